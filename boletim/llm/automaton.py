"""Compile multiple byte-level regular expressions into one minimal, array-backed DFA.

Patterns may use literals, character classes, alternation, groups, greedy quantifiers and ``(?i)``.
They are parsed with Python's regex parser and converted to a Glushkov position automaton, which is
determinised by subset construction and minimised by Moore's partition refinement.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser

import numpy as np

START = 0
MAX_PATTERNS = 63
MAX_STATES = 50_000

_LANE_BYTES = 128
_ALL_BYTES = frozenset(range(256))
_CATEGORIES = {"DIGIT": rb"\d", "SPACE": rb"\s", "WORD": rb"\w"}


@dataclass(frozen=True)
class Automaton:
    """A DFA whose next state is ``transitions[state, byte_class[byte]]``. The last class resets any state to ``START``.

    Bit ``p`` of ``accepts[state]`` is set if a match of pattern ``p`` ends in that state.
    """

    byte_class: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def scan(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each match's last byte in ``data`` and a bitmask of the patterns that match there.

        The state resets at each of ``text_offsets``. The input is split into lanes that are scanned in
        lockstep from ``START``. Each lane is then rescanned from the previous lane's final state until it
        converges with the states already computed.
        """
        n_classes = self.transitions.shape[1]
        classes = np.insert(self.byte_class.take(data), text_offsets, n_classes - 1)
        lanes = np.pad(
            classes, (0, -len(classes) % _LANE_BYTES), constant_values=n_classes - 1
        )
        lanes = np.ascontiguousarray(lanes.reshape(-1, _LANE_BYTES).T)
        # Store states as row offsets into the flattened table to save a multiplication per byte.
        table = (self.transitions * n_classes).ravel()
        states = np.empty(lanes.shape, np.int32)
        state = np.zeros(lanes.shape[1], np.int32)
        for step, symbols in enumerate(lanes):
            state = table.take(state + symbols, out=states[step], mode="clip")
        _reconcile_lane_states(table, lanes, states)
        steps, lane_ids = np.nonzero(
            np.repeat(self.accepts != 0, n_classes).take(states, mode="clip")
        )
        positions = lane_ids * _LANE_BYTES + steps
        order = np.argsort(positions)
        resets_before = np.searchsorted(
            text_offsets + np.arange(len(text_offsets)), positions[order]
        )
        return (
            positions[order] - resets_before,
            self.accepts[states[steps, lane_ids][order] // n_classes],
        )


def _reconcile_lane_states(
    table: np.ndarray, lanes: np.ndarray, states: np.ndarray
) -> None:
    """Update ``states`` in place until every lane starts from the previous lane's final state.

    In prose, a lane converges within a few bytes regardless of its initial state. In a long run such as
    base64, a correction would propagate only one lane at a time, so it is also applied speculatively to
    later lanes. The lookahead quadruples whenever the correction propagates through all of them.
    """
    n_lanes = lanes.shape[1]

    def rescan_lanes(lane_ids: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Rescan ``lane_ids`` from ``state`` and return the successors of lanes whose final state changed."""
        for step, symbols in enumerate(lanes):
            if not len(lane_ids):
                break
            state = table[state + symbols[lane_ids]]
            changed = state != states[step, lane_ids]
            lane_ids = lane_ids[changed]
            state = state[changed]
            states[step, lane_ids] = state
        return lane_ids[lane_ids + 1 < n_lanes] + 1

    stale_lanes = np.arange(1, n_lanes)
    lookahead_by_lane = np.ones(n_lanes + 2, np.int64)
    while len(frontier := rescan_lanes(stale_lanes, states[-1, stale_lanes - 1])):
        lookahead = np.minimum(
            lookahead_by_lane[frontier], np.diff(frontier, append=n_lanes)
        )
        speculative = np.arange(lookahead.sum()) + np.repeat(
            frontier - (lookahead.cumsum() - lookahead), lookahead
        )
        stale_lanes = np.union1d(
            speculative,
            rescan_lanes(speculative, np.repeat(states[-1, frontier - 1], lookahead)),
        )
        lookahead_by_lane[:] = 1
        lookahead_by_lane[frontier + lookahead + 1] = 4 * lookahead


class Matcher:
    """Runs an anchored automaton byte by byte from a given offset."""

    def __init__(self, automaton: Automaton):
        self._rows = automaton.transitions[:, automaton.byte_class].tolist()
        self._accepts = automaton.accepts.tolist()
        self._staying = [
            bytes(b for b in range(256) if row[b] == state)
            for state, row in enumerate(self._rows)
        ]
        is_absorbing = (
            automaton.transitions[:, :-1] == np.arange(len(self._rows))[:, None]
        ).all(axis=1)
        self._is_dead = (is_absorbing & (automaton.accepts == 0)).tolist()

    def longest(self, data: memoryview, start: int) -> tuple[int, int]:
        """Find the longest match of the first pattern at ``start``.

        Returns its end offset and a bitmask of the patterns that match exactly the same span.
        """
        state, longest_match = START, (start, 0)
        for offset in range(start, len(data), _LANE_BYTES):
            chunk = bytes(data[offset : offset + _LANE_BYTES])
            # Skip all but the last of the leading bytes that leave the state unchanged.
            n_skipped = max(len(chunk) - len(chunk.lstrip(self._staying[state])) - 1, 0)
            for end, byte in enumerate(chunk[n_skipped:], offset + n_skipped + 1):
                state = self._rows[state][byte]
                if self._accepts[state] & 1:
                    longest_match = end, self._accepts[state]
                elif self._is_dead[state]:
                    return longest_match
        return longest_match


def compile_patterns(
    patterns: Sequence[str], anchored: bool, backwards: bool = False
) -> Automaton:
    """Compile ``patterns`` into a minimal DFA.

    Matches start at the first byte if ``anchored``, otherwise anywhere. Set ``backwards`` to match reversed text.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton holds at most {MAX_PATTERNS} patterns.")
    nfa, first_set, last_sets = _PositionAutomaton(backwards), 0, []
    for pattern in patterns:
        parsed = _parser.parse(pattern.encode())
        nullable, first, last = nfa.sequence(parsed, parsed.state.flags)
        if nullable:
            raise ValueError(f"{pattern!r} matches the empty text.")
        first_set, last_sets = first_set | first, [*last_sets, last]

    # Position sets are integer bitmasks. Bytes matched by the same positions form an equivalence class.
    byte_masks = [
        sum(1 << pos for pos, byte_set in enumerate(nfa.bytes) if byte in byte_set)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    subsets = [0]
    state_ids = {0 if not anchored else None: START}
    transitions = []
    for state, subset in enumerate(subsets):
        follow_set = nfa.after(subset) | (
            first_set if state == START or not anchored else 0
        )
        for target in (follow_set & mask for mask in class_masks):
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
        transitions.append(START)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need more than {MAX_STATES} states; avoid long counted repeats."
            )
    accepts = [
        sum(1 << bit for bit, last in enumerate(last_sets) if subset & last)
        for subset in subsets
    ]
    byte_class = np.array(
        [class_masks.index(mask) for mask in byte_masks],
        np.uint8 if len(class_masks) < 256 else np.uint16,
    )
    return Automaton(
        byte_class,
        *_minimise(
            np.reshape(transitions, (len(subsets), -1)), np.array(accepts, np.int64)
        ),
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states. Groups are numbered in order of their first state, so ``START`` keeps its id."""
    signatures, n_groups = accepts[:, None], 0
    while True:
        group_ids: dict[bytes, int] = {}
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == n_groups:
            representatives = np.unique(groups, return_index=True)[1]
            return groups[transitions[representatives]], accepts[representatives]
        signatures, n_groups = np.column_stack([groups, groups[transitions]]), len(
            group_ids
        )


class _PositionAutomaton:
    """A Glushkov NFA, stored as the byte set and follow set of each pattern position.

    Each subexpression is described by a ``(nullable, first, last)`` tuple: whether it matches the empty
    string, and bitmasks of its first and last positions.
    """

    def __init__(self, backwards: bool):
        self.bytes: list[frozenset[int]] = []
        self._follow: list[int] = []
        self._backwards = backwards

    def after(self, subset: int) -> int:
        follow_set = 0
        for pos in _iter_set_bits(subset):
            follow_set |= self._follow[pos]
        return follow_set

    def sequence(self, items: Sequence, flags: int) -> tuple[bool, int, int]:
        return self._chain(
            [
                self._piece(*item, flags)
                for item in list(items)[:: -1 if self._backwards else 1]
            ]
        )

    def _chain(self, fragments: list[tuple[bool, int, int]]) -> tuple[bool, int, int]:
        nullable, first, last = True, 0, 0
        for next_nullable, next_first, next_last in fragments:
            self._link(last, next_first)
            first = first | (next_first if nullable else 0)
            last = next_last | (last if next_nullable else 0)
            nullable &= next_nullable
        return nullable, first, last

    def _link(self, sources: int, targets: int) -> None:
        for pos in _iter_set_bits(sources):
            self._follow[pos] |= targets

    def _piece(self, opcode, argument, flags: int) -> tuple[bool, int, int]:
        match opcode.name:
            case "SUBPATTERN":
                _, add_flags, del_flags, subpattern = argument
                return self.sequence(subpattern, (flags | add_flags) & ~del_flags)
            case "BRANCH":
                nullables, first_sets, last_sets = zip(
                    *(self.sequence(branch, flags) for branch in argument[1])
                )
                return any(nullables), sum(first_sets), sum(last_sets)
            case "MAX_REPEAT":
                min_count, max_count, subpattern = argument
                unbounded = max_count == _parser.MAXREPEAT
                copies = [
                    self.sequence(subpattern, flags)
                    for _ in range(max(min_count, 1) if unbounded else max_count)
                ]
                if unbounded:
                    self._link(copies[-1][2], copies[-1][1])
                return self._chain(
                    [
                        (nullable or i >= min_count, *masks)
                        for i, (nullable, *masks) in enumerate(copies)
                    ]
                )
        self.bytes.append(_byte_set(opcode, argument, flags))
        self._follow.append(0)
        return False, 1 << len(self.bytes) - 1, 1 << len(self.bytes) - 1


def _iter_set_bits(mask: int):
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _byte_set(opcode, argument, flags: int) -> frozenset[int]:
    match opcode.name:
        case "LITERAL" | "RANGE":
            matched = bytes(
                [argument]
                if opcode.name == "LITERAL"
                else range(argument[0], argument[1] + 1)
            )
            return frozenset(
                matched + matched.swapcase() if flags & re.IGNORECASE else matched
            )
        case "NOT_LITERAL":
            return _ALL_BYTES - _byte_set(_parser.LITERAL, argument, flags)
        case "ANY":
            return _ALL_BYTES if flags & re.DOTALL else _ALL_BYTES - {ord("\n")}
        case "CATEGORY":
            matched = frozenset(
                b"".join(
                    re.findall(
                        _CATEGORIES[argument.name.split("_")[-1]], bytes(range(256))
                    )
                )
            )
            return _ALL_BYTES - matched if "_NOT_" in argument.name else matched
        case "IN":
            matched = frozenset().union(
                *(
                    _byte_set(*item, flags)
                    for item in argument
                    if item[0].name != "NEGATE"
                )
            )
            return _ALL_BYTES - matched if argument[0][0].name == "NEGATE" else matched
    raise ValueError(
        f"{opcode.name} is not supported: no anchors, look-around, lazy repeats or back-references."
    )

"""Find the passages of a benchmark in training documents, and remove them or the documents.

Only built-in functions are used. The benchmark's windows are broadcast under their hashes, every
window of every document probes them inside generated code, and a hit counts once the words
themselves compare equal. Texts are not shuffled to find hits.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.rows import document_key, unpack, join_findings
from boletim.operators.skew import BROADCAST_BYTES
from boletim.workspace import stage

WINDOW = 10

# All of ASCII but letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_WORD, _BYTES_PER_WINDOW = 16, 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """A row per input row: ``doc_id``, ``n_words``, the ``hit_words`` by position from 0, and the ``item_ids``.

    Words are runs of ASCII letters, digits and anything beyond ASCII, with A-Z lowered. A window is
    ``window`` consecutive words of a ``benchmark`` item, or all the words of a shorter one. A word
    is hit if it lies inside any occurrence of a window. Null and empty texts have no words, on
    either side. Item ids are distinct and sorted as strings; an item without one hits words but is
    not listed. Repeated rows get the same findings.

    A benchmark whose windows exceed ``max_broadcast_bytes`` is broadcast in parts, a scan for each.
    An empty table of documents gives no rows, an empty benchmark no hits, and other columns are ignored.
    """
    findings = _compute_contamination(docs, benchmark, window, max_broadcast_bytes)
    each_row = findings.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows")))
    return each_row.select("key.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """The rows in which :func:`find_contamination` hits no word, as they are."""
    hit = _compute_contamination(docs, benchmark, window, BROADCAST_BYTES).filter(
        F.size("hit_words") > 0
    )
    return unpack(join_findings(docs, stage(hit.select("key")), "left_anti"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """All rows, with each hit word and the separators after it cut from ``text``. Other texts stay as they are."""
    hit = _compute_contamination(docs, benchmark, window, BROADCAST_BYTES).filter(
        F.size("hit_words") > 0
    )
    marked = join_findings(docs, stage(hit.select("key", "hit_words")))
    text = F.col("row.text")
    word_and_gap = F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*")
    marked = marked.withColumn(
        "pieces",
        F.when(F.isnotnull("hit_words"), F.regexp_extract_all(text, word_and_gap, 0)),
    )
    rest = F.expr(
        "transform(array_except(sequence(0, size(pieces) - 1), hit_words), place -> pieces[place])"
    )
    cleaned = F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), F.array_join(rest, "")
    )
    return unpack(
        marked, {"text": F.when(F.isnull("hit_words"), text).otherwise(cleaned)}
    )


def _words() -> Column:
    lowered = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.array_remove(F.split(lowered, f"[{_SEPARATORS}]+"), "").alias("words")


def _explode_positions(last: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).alias("position")


def _ngram_hash(position: Column, length: int) -> Column:
    return F.xxhash64(*(F.get("words", position + shift) for shift in range(length)))


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), _words())
    windows = stage(
        items.select("*", _explode_positions(F.size("words") - window))
        .select(
            "item_id", F.slice("words", F.col("position") + 1, window).alias("words")
        )
        .filter(F.size("words") > 0)
        .distinct()
    )
    overhead = F.size("words") * _BYTES_PER_WORD + _BYTES_PER_WINDOW
    n_bytes = F.octet_length(F.concat_ws("", "item_id", "words")) + overhead
    total, lengths = windows.agg(F.sum(n_bytes), F.collect_set(F.size("words"))).first()
    parts = max(1, math.ceil((total or 0) / max_broadcast_bytes))

    def scan(part: int) -> DataFrame:
        share = windows.filter(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(parts)) == part
        )
        return _find_ngram_matches(docs, share, sorted(lengths) or [window])

    hits = (
        scan(0)
        if parts == 1
        else reduce(DataFrame.union, (stage(scan(part)) for part in range(parts)))
    )
    covered = F.transform(
        F.collect_set("span"), lambda span: F.sequence(span["first"], span["last"])
    )
    return hits.groupBy("key", "n_words").agg(
        (F.count_if("opens_row") / parts).cast("long").alias("n_rows"),
        F.array_sort(F.array_distinct(F.flatten(covered))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )


def _find_ngram_matches(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """A row for each verified hit. Every document's first probe is kept too, so that clean ones need no second scan."""
    wanted = windows.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
    # Hashing skips nulls, so a short window hashes as it does when probed at its own length.
    wanted = wanted.select(
        _ngram_hash(F.lit(0), lengths[-1]).alias("hash"),
        F.col("words").alias("window"),
        "item_ids",
    )
    position = F.col("position")
    length = F.col("length")
    probe = F.coalesce(
        *(F.when(length == n, _ngram_hash(position, n)) for n in lengths)
    )
    probes = (
        docs.select(document_key(), _words())
        .select("*", _explode_positions(F.size("words") - lengths[0]))
        .select("*", F.explode(F.lit(lengths)).alias("length"))
        .withColumn("probe", probe)
    )
    same_hash = (F.col("probe") == F.col("hash")) & (F.size("window") == length)
    verified = same_hash & (F.slice("words", position + 1, length) == F.col("window"))
    span = F.struct(position.alias("first"), (position + length - 1).alias("last"))
    return (
        probes.join(F.broadcast(wanted), verified, "left")
        .withColumn("opens_row", (position == 0) & (length == lengths[0]))
        .filter(F.col("opens_row") | F.isnotnull("hash"))
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            "opens_row",
            F.when(F.isnotnull("hash"), span).alias("span"),
            "item_ids",
        )
    )

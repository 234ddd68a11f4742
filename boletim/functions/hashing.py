"""Salted pseudonyms and row fingerprints."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from boletim.functions import ColumnOrName

PSEUDONYM_COLUMN = "aluno_anon_id"

_DIGEST_BYTES = 32


def pseudonym(value: ColumnOrName, salt: str) -> Column:
    """Lower-case hex SHA-256 of the salt followed by the value; null stays null."""
    if not salt:
        raise ValueError(
            "A non-empty salt is required: unsalted hashes of short codes are easily reversed."
        )
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.sha2(F.concat(F.lit(salt), text), 256)


def pack_pseudonyms(df: DataFrame) -> DataFrame:
    """Pseudonyms as bytes, in half the room. Any other text is padded beyond their length, so that nothing is lost."""
    text = F.col(PSEUDONYM_COLUMN)
    is_digest = text.rlike(rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z")
    padded = F.concat(F.lit(bytes(_DIGEST_BYTES + 1)), text.cast("binary"))
    return df.withColumn(
        PSEUDONYM_COLUMN, F.when(is_digest, F.unhex(text)).otherwise(padded)
    )


def shuffle_with_packed_pseudonyms(
    df: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``shuffle`` to ``df`` with any pseudonyms :func:`packed`. A shuffle's own compression cannot shrink hex."""
    if (PSEUDONYM_COLUMN, "string") not in df.dtypes:
        return shuffle(df)
    data = F.col(PSEUDONYM_COLUMN)
    other = data.substr(F.lit(_DIGEST_BYTES + 2), F.length(data)).cast("string")
    text = F.when(F.length(data) == _DIGEST_BYTES, F.lower(F.hex(data))).otherwise(
        other
    )
    return shuffle(pack_pseudonyms(df)).withColumn(PSEUDONYM_COLUMN, text)


def fingerprint(df: DataFrame, names: Sequence[str], salt: str) -> Column:
    """32 bytes that are equal for two rows exactly when their values in ``names`` are, null matching null.

    The hash is salted because the values may be personal. Timestamps go in as microseconds,
    which JSON would cut to milliseconds.
    """
    timestamps = {
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    }
    values = [
        F.unix_micros(name).alias(name) if name in timestamps else name
        for name in names
    ]
    return F.unhex(pseudonym(F.to_json(F.struct(*values)), salt))

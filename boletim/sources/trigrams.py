"""A persistent trigram index that lets a search read only the relevant postings instead of scanning every name.

Each position in a name is indexed by the trigram that starts there, or by a shorter n-gram at the end of
the name. A term matches where its trigrams occur at the expected relative offsets, and a term under three
characters matches by prefix. The postings alone therefore give exactly the same matches as a full scan,
and names are looked up only for the returned results.
"""

import operator
import zlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions.text import fold_text
from boletim.operators.search import RESULT_COLUMNS, first_matches, searchable_texts
from boletim.sources.tables import ParquetTable
from boletim.workspace import stage

# Postings are sharded by first character and sorted within each shard, so Parquet statistics enable data skipping.
SHARDS = 32

_GRAM_LENGTH = 3
_POSTINGS_DDL = "gram string, kind string, code string, field int, place int, shard int"


class TrigramIndex:
    """A trigram index, stored at ``path``, over the entries from :func:`boletim.operators.search.name_index`."""

    def __init__(self, spark: SparkSession, path: str):
        self._entries = ParquetTable(
            spark, f"{path}/entries", "kind string, code string, name string"
        )
        self._postings = ParquetTable(
            spark, f"{path}/postings", _POSTINGS_DDL, ["shard"]
        )

    def build(self, entries_df: DataFrame) -> None:
        """Write a new index. The sort's range partitioning spreads frequent trigrams across tasks to avoid skew."""
        staged_df = stage(
            entries_df.select(*self._entries.schema.names).orderBy("code"),
            self._entries.path,
        )
        texts_df = staged_df.select(
            "kind",
            "code",
            F.posexplode(F.array(*searchable_texts())).alias("field", "text"),
        )
        grams = F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{1,{_GRAM_LENGTH}}}))."))
        postings_df = texts_df.dropna(subset="text").select(
            "*", F.posexplode_outer(grams).alias("place", "gram")
        )
        shard = F.expr(f"int(crc32(left(gram, 1)) % {SHARDS})")
        sharded_df = postings_df.fillna({"gram": "", "place": 0}).withColumn(
            "shard", shard
        )
        sorted_df = sharded_df.select(*self._postings.schema.names).orderBy(
            "shard", "gram", "code"
        )
        sorted_df.write.partitionBy("shard").parquet(self._postings.path)

    def search(self, terms: Sequence[str], limit: int = 20) -> DataFrame:
        """Search the index, returning the same rows as :func:`boletim.operators.search.search`."""
        if not self._postings.exists():
            raise FileNotFoundError(self._postings.path)
        empty_df = self._postings.read_partitions([]).selectExpr(
            "gram AS term", "kind", "code"
        )
        matches_df = stage(
            reduce(DataFrame.union, map(self._matches, dict.fromkeys(terms)), empty_df)
        )
        top_matches_df = stage(first_matches(matches_df, limit))
        # There are at most ``limit`` codes per term and kind, so collect them and push the filter down to the scan.
        names_df = self._entries.read().filter(
            F.col("code").isin(top_matches_df.agg(F.collect_set("code")).first()[0])
        )
        return top_matches_df.join(names_df, ["kind", "code"]).select(*RESULT_COLUMNS)

    def _matches(self, term: str) -> DataFrame:
        normalized = fold_text(term)
        last_offset = max(len(normalized) - _GRAM_LENGTH, 0)
        grams = {
            offset: normalized[offset : offset + _GRAM_LENGTH]
            for offset in (*range(0, last_offset, _GRAM_LENGTH), last_offset)
        }
        shards = (
            {zlib.crc32(gram[:1].encode()) % SHARDS for gram in grams.values()}
            if normalized
            else range(SHARDS)
        )
        gram_predicates = {
            offset: _matches_gram(gram) for offset, gram in grams.items()
        }

        postings_df = self._postings.read_partitions([shard] for shard in shards)
        start_positions = F.array(
            *(
                F.when(predicate, F.col("place") - offset)
                for offset, predicate in gram_predicates.items()
            )
        )
        gram_matches_df = postings_df.filter(
            reduce(operator.or_, gram_predicates.values())
        ).withColumn("start", F.explode(start_positions))
        term_matches_df = (
            gram_matches_df.dropna()
            .groupBy("kind", "code", "field", "start")
            .count()
            .filter(F.col("count") == len(grams))
        )
        return term_matches_df.select(
            F.lit(term).alias("term"), "kind", "code"
        ).distinct()


def _matches_gram(gram: str) -> Column:
    return (
        F.col("gram") == gram
        if len(gram) == _GRAM_LENGTH
        else F.col("gram").startswith(gram)
    )

"""A persistent inverted n-gram index for ASCII case-insensitive substring search.

The index consists of two append-only Parquet tables. `postings` maps each n-gram (up to three characters from any
offset in a text) to the entries containing it. `entries` stores every version of each entry's texts. A search
intersects the postings of a term's n-grams, or does a prefix scan for a short term, then verifies the candidates
against their current texts.

Verification makes stale postings and key collisions harmless. An update therefore only appends rows, postings first,
and an interrupted update is completed by the next one.
"""

import functools
import math
import operator
import string
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_min,
    array_size,
    broadcast,
    col,
    collect_set,
    count,
    crc32,
    explode,
    flatten,
    ifnull,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    substring,
    transform,
    translate,
    xxhash64,
)

from inkmill.functions.lists import entry_count
from inkmill.functions.text import or_default
from inkmill.operators.columns import create_literal_df, project, struct_of
from inkmill.operators.keyed import among, get_latest_per_key
from inkmill.operators.materialize import save_with_metrics
from inkmill.sources import files

NGRAM_SIZE = 3

# Partitions per table: postings are sharded by an n-gram's first character, entries by key. Each file is sorted.
NUM_SHARDS = 32

# Any one of a term's n-grams finds all its matches; additional ones only reduce the candidates to verify.
MAX_NGRAMS_PER_TERM = 12

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _lowercase_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_ngrams(texts_col: str) -> Column:
    ngram_pattern = lit(f"(?s)(?=(.{{1,{NGRAM_SIZE}}})).")
    return flatten(
        transform(
            texts_col,
            lambda text: regexp_extract_all(_lowercase_ascii(text), ngram_pattern, 1),
        )
    )


def _probes(term: str) -> set[str]:
    """Return n-gram prefixes that must all be present in any text containing the term."""
    lowercased = term.translate(_ASCII_LOWERCASE_TABLE)
    num_offsets = max(len(term) - NGRAM_SIZE + 1, 1)
    return {
        lowercased[i : i + NGRAM_SIZE]
        for i in range(0, num_offsets, math.ceil(num_offsets / MAX_NGRAMS_PER_TERM))
    }


class SubstringIndex:
    """A single-writer index stored in `folder`, with entries identified by the non-null string columns `id_columns`."""

    def __init__(self, spark: SparkSession, folder: str, id_columns: Sequence[str]):
        self._spark = spark
        self._folder = folder
        self._identity = list(id_columns)
        id_schema = ", ".join(f"`{name}` string" for name in id_columns)
        self._schemas = {
            "postings": "gram string, key bigint, shard int",
            "entries": f"key bigint, {id_schema}, version bigint, texts array<string>, shard int",
        }

    def _exists(self, table: str) -> bool:
        return files.exists(self._spark, f"{self._folder}/{table}")

    def _read(self, table: str) -> DataFrame:
        if not self._exists(table):
            return create_literal_df(self._spark, [], self._schemas[table])
        return self._spark.read.schema(self._schemas[table]).parquet(
            f"{self._folder}/{table}"
        )

    def _append(self, table: str, df: DataFrame, *order_by: str) -> None:
        sorted_df = df.repartitionByRange("shard", *order_by).sortWithinPartitions(
            "shard", *order_by
        )
        sorted_df.write.parquet(
            f"{self._folder}/{table}", mode="append", partitionBy="shard"
        )

    def update(self, entries: DataFrame) -> DataFrame:
        """Sync the index to a full snapshot of entries (one row each, with a `texts` array) and return the changed ones.

        Only changed entries and their new n-grams are written. A removed entry gets a tombstone version with no texts.
        """
        empty_texts = array().cast("array<string>")
        incoming_df = project(
            entries,
            *self._identity,
            texts=sort_array(array_distinct(array_compact("texts"))),
        )
        stored_df = project(
            self._read("entries"), *self._identity, "version", before="texts"
        )
        joined_df = project(
            incoming_df.join(
                get_latest_per_key(stored_df, self._identity, "version"),
                self._identity,
                "full",
            ),
            *self._identity,
            key=xxhash64(*self._identity),
            version=or_default("version", 0) + 1,
            texts=ifnull("texts", empty_texts),
            before=ifnull("before", empty_texts),
        )
        changed_df, num_changed = save_with_metrics(
            joined_df.filter("texts != before"), count("*")
        )
        if num_changed:
            postings = changed_df.select(
                explode(
                    array_except(_extract_ngrams("texts"), _extract_ngrams("before"))
                ).alias("gram"),
                "key",
            )
            ngram_shard = crc32(substring("gram", 1, 1)) % NUM_SHARDS
            self._append(
                "postings", postings.withColumn("shard", ngram_shard), "gram", "key"
            )
            self._append(
                "entries",
                changed_df.drop("before").withColumn("shard", pmod("key", NUM_SHARDS)),
                "key",
            )
        return changed_df.select(*self._identity, "version", "texts")

    def candidates(self, terms: Sequence[str]) -> DataFrame:
        """Return each `term` with the `key` of every entry that ever had its n-grams, reading only their postings."""
        probe_rows = [
            (term, probe, len(_probes(term)))
            for term in set(terms)
            for probe in _probes(term)
        ]
        probes = sorted({probe for _, probe, _ in probe_rows})
        shards = (
            range(NUM_SHARDS)
            if "" in probes
            else {zlib.crc32(probe[0].encode()) % NUM_SHARDS for probe in probes}
        )
        ngram = col("gram")
        prefix_filters = (
            ngram.startswith(probe) for probe in probes if len(probe) < NGRAM_SIZE
        )
        matches_probe = functools.reduce(
            operator.or_, prefix_filters, ngram.isin(probes)
        )
        postings = self._read("postings").filter(
            col("shard").isin(sorted(shards)) & matches_probe
        )
        prefixes = array_distinct(
            array(*(substring(ngram, 1, length) for length in range(NGRAM_SIZE + 1)))
        )
        probes_df = broadcast(
            create_literal_df(
                self._spark, probe_rows, "term string, probe string, needed int"
            )
        )
        hits = (
            project(postings, "key", probe=explode(prefixes))
            .join(probes_df, "probe")
            .groupBy("term", "key", "needed")
        )
        return (
            hits.agg(array_size(collect_set("probe")).alias("met"))
            .filter("met = needed")
            .select("term", "key")
        )

    def search(self, terms: Sequence[str]) -> DataFrame:
        """Find entries containing each `term`, with the count of matching texts (`matches`) and the shortest (`best_text`)."""
        candidates, shards = save_with_metrics(
            self.candidates(terms), collect_set(pmod("key", NUM_SHARDS))
        )
        shard_entries = self._read("entries").filter(col("shard").isin(list(shards)))
        versions = among(shard_entries, "key", candidates.select("key"))
        latest_df = get_latest_per_key(
            versions, ["key", *self._identity], "version"
        ).join(candidates, "key")
        matching_texts = F.filter(
            "texts",
            lambda text: _lowercase_ascii(text).contains(_lowercase_ascii(col("term"))),
        )
        texts_with_length = transform(
            "holding", lambda text: struct_of(length=F.length(text), text=text)
        )
        match_columns = {
            "matches": entry_count("holding"),
            "best_text": array_min(texts_with_length)["text"],
        }
        return project(
            latest_df.withColumn("holding", matching_texts),
            "term",
            *self._identity,
            **match_columns,
        ).filter("matches > 0")

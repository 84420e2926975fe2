"""Allow or block URLs against a rule table of any size, using a sort-merge range join.

A rule ``(host, path)`` matches its host and all subdomains when the rule's path is a prefix of the URL's path.
Its key is the reversed host labels, a slash and the path, so the URLs it matches on one host form a key
interval, and any two such intervals are either nested or disjoint. A URL has one probe key for each ancestor
of its host. Probe keys and rules are range-partitioned and sorted together, and a single sweep per range keeps
the open intervals on a stack, with the longest matching rule on top.

Precedence goes to the longest rule (host plus path), then the longer host, then ``block``. The host runs from
the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues up to ``?`` or
``#``. Both are empty if the URL is null or has no ``://``. Rules without a host are ignored, and a
null rule path matches every path. URLs are never truncated, and duplicate rows each get a verdict. Empty
input produces no rows, and extra input columns never cause name collisions.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    desc_nulls_last,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from clerkwork.llm.batches import iter_groups, concat_ranges
from clerkwork.llm.tables import get_shuffle_partitions, stored
from clerkwork.operators.joins import join_summary

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 50
_BOUNDARY_BYTES = 256
_SORT_KEY_SCHEMA = pa.schema({"key": pa.binary(), "salt": pa.int64()})
_SORT_ORDER = [(name, "ascending") for name in _SORT_KEY_SCHEMA.names]
_ENTRY_SCHEMA = "key binary, salt long, host string, path string, verdict string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match pages (``page_id, url``) against rules (``host, path, verdict``); any verdict except ``allow`` blocks.

    Returns one row per input row: ``page_id, host, path``, the winning ``rule`` or null, and ``verdict``.
    """
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group_idx), lit(""))
        for group_idx in (1, 2)
    )
    urls = stored(
        pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path")),
        "addresses",
    )
    rules = (
        rules.where(col("host") != "")
        .groupBy(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(
            F.max(when(col("verdict") == ALLOW, ALLOW).otherwise(BLOCK)).alias(
                "verdict"
            )
        )
    )
    rules = stored(rules, "url-rules")
    matches = _range_join(_build_probe_keys(urls, rules), rules)
    rule = concat("rule_host", "rule_path")
    precedence = struct(
        length(rule).alias("length"), length("rule_host"), "verdict", rule.alias("rule")
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    return join_summary(urls, best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _build_lookup_key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("/"), "path").cast("binary").alias("key")


def _build_probe_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a probe key for each distinct URL at each host depth that occurs in the rules."""
    depths = rules.agg(collect_set(size(_reversed_host_labels()))).first()[0]
    distinct_urls = urls.select("host", "path").distinct()
    probes = distinct_urls.withColumn("depth", explode(lit(depths).cast("array<int>")))
    return probes.where(col("depth") <= size(_reversed_host_labels())).select(
        _build_lookup_key(F.slice(_reversed_host_labels(), 1, col("depth"))),
        xxhash64("host", "path").alias("salt"),
        "host",
        "path",
        lit(None).cast("string").alias("verdict"),
    )


def _range_join(probes: DataFrame, rules: DataFrame) -> DataFrame:
    """Join probes to rules. Boundaries are sampled from keys *and salts*, so even a hot key shared by many hosts is split."""
    entries = probes.union(
        rules.select(
            _build_lookup_key(_reversed_host_labels()),
            xxhash64("host", "path"),
            "host",
            "path",
            "verdict",
        )
    )
    entries = stored(entries, "url-keys")
    n_ranges = get_shuffle_partitions(probes)
    sample_df = entries.select(substring("key", 1, _BOUNDARY_BYTES), "salt").toDF(
        "key", "salt"
    )
    sample_df = sample_df.orderBy(xxhash64("key", "salt")).limit(
        n_ranges * _SAMPLES_PER_RANGE
    )
    sample = sample_df.toArrow().cast(_SORT_KEY_SCHEMA).sort_by(_SORT_ORDER)
    boundaries = (
        sample.take(len(sample) * np.arange(1, n_ranges) // n_ranges)
        if len(sample)
        else sample
    )
    return (
        entries.mapInArrow(
            partial(_assign_range_partitions, boundaries), f"{_ENTRY_SCHEMA}, range int"
        )
        .repartitionById(n_ranges, "range")
        .sortWithinPartitions("range", "key", desc_nulls_last("verdict"))
        .mapInArrow(
            _sweep_rule_matches,
            "host string, path string, rule_host string, rule_path string, verdict string",
        )
    )


def _assign_range_partitions(
    boundaries: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each probe to its range partition, and replicate each rule to every range its interval overlaps."""
    for batch in batches:
        probes, rules = batch.filter(batch["verdict"].is_null()), batch.filter(
            batch["verdict"].is_valid()
        )
        yield probes.append_column(
            "range",
            pa.array(_find_range_indices(probes["key"], probes["salt"], boundaries)),
        )

        # The byte 0xFF never occurs in UTF-8, so this key sorts after every key that the rule matches.
        upper_bounds = pc.binary_join_element_wise(rules["key"], b"\xff", b"")
        min_salts = pa.array(np.full(len(rules), np.iinfo(np.int64).min))
        first, last = (
            _find_range_indices(keys, min_salts, boundaries)
            for keys in (rules["key"], upper_bounds)
        )
        replicated_rules = rules.take(
            np.repeat(np.arange(len(rules)), last - first + 1)
        )
        yield replicated_rules.append_column(
            "range", pa.array(concat_ranges(first, last - first + 1), pa.int32())
        )


def _find_range_indices(
    keys: pa.Array, salts: pa.Array, boundaries: pa.Table
) -> np.ndarray:
    """Count the boundaries at or before each ``(key, salt)``, using a single stable sort of both inputs."""
    merged = pa.concat_tables(
        [boundaries, pa.table([keys, salts], schema=_SORT_KEY_SCHEMA)]
    )
    order = pc.sort_indices(merged, _SORT_ORDER).to_numpy()
    range_indices = np.empty(len(order), np.int32)
    range_indices[order] = np.cumsum(order < len(boundaries))
    return range_indices[len(boundaries) :]


def _sweep_rule_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in iter_groups(batches, "range"):
        rule_stack = []
        for batch in group:
            matches = []
            columns = (
                batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
            )
            for key, host, path, verdict in zip(*columns, strict=True):
                while rule_stack and not key.startswith(rule_stack[-1][0]):
                    rule_stack.pop()
                if verdict is not None:
                    rule_stack.append((key, host, path, verdict))
                elif rule_stack:
                    matches.append((host, path, *rule_stack[-1][1:]))
            if matches:
                columns = [
                    pa.array(column, pa.string())
                    for column in zip(*matches, strict=True)
                ]
                yield pa.record_batch(
                    columns, ["host", "path", "rule_host", "rule_path", "verdict"]
                )

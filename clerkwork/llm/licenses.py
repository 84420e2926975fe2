"""Detect the license of every file in a directory tree, using only DataFrame operations.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors of unigrams and bigrams. A license
file (LICENSE, COPYING, etc., excluding source files) is treated as a single notice. In any other file that mentions
a license or copyright anywhere in its text, each such line is a notice, as is each block of adjacent lines made up
mostly of template terms. Each notice is scored independently, with copyright holder names removed.

A file is assigned the license of its best match. If it declares a license but has no match, it is ``NOASSERTION``.
Otherwise it inherits from the nearest enclosing directory that contains a license file; a bare "All rights reserved"
or a reference to a license file is only used when there is nothing to inherit. An unmatched license file is also
``NOASSERTION`` and still overrides parent directories. If a directory has several license files, the best match wins.

Ties are broken by license name. A null text has no notices, a null path inherits nothing, and duplicate rows
each produce an output row. Texts are never truncated. Empty input returns no rows, and extra columns are
ignored regardless of their names.
"""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from clerkwork.llm.license_templates import PROPRIETARY_LICENSE, TEMPLATES
from clerkwork.llm.tables import doc_id, stored, text_or_empty
from clerkwork.operators.columns import evaluate_once
from clerkwork.operators.joins import join_summary, with_join_hint
from clerkwork.sources.tables import create_dataframe

MIN_COSINE = 0.5
UNRECOGNISED = "NOASSERTION"

# Minimum fraction of a line's terms that must occur in templates for it to join a block. Blocks allow one-line gaps.
MIN_LEGAL_TERM_RATIO = 2 / 3
# A notice with at most this many terms only matches templates that contain all of its version numbers.
SHORT_NOTICE_TERMS = 60

# License file names: any case with a documentation extension or none, or uppercase with any non-source extension.
_LICENSE_FILE_PATTERN = (
    r"(^|/)((?i:((un)?licen[cs]e|copying)(([._-][^/]*)?\.(txt|md|markdown|rst|adoc))?)"
    r"|((UN)?LICEN[CS]E|COPYING)[._-](?!([^/]*\.)?(c|cc|cpp|cs|go|h|java|js|json|php|py|rb|rs|sh|ts)$)[^/]*)$"
)
_MENTION_PATTERN = "(?i)licen[cs]e|copyright|rights reserved|public domain"
_DECLARATION_PATTERN = r"(?i)spdx-license-identifier|licen[cs]ed under|(released|distributed|available) under .{0,80}licen[cs]e"
_FILE_REFERENCE_PATTERN = (
    r"(?i)(licen[cs]e|copying)(\.\w+)? file|(file|see) (licen[cs]e|copying)\b"
)
_COPYRIGHT_HOLDER_PATTERN = r"(?m)(copyright\s*(\(c\)|©|[0-9]{4})|\(c\)|©).*?(?=\. |$|all rights|licensed|released|distributed)"
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[1-9][0-9]*)?"
_VERSION_PATTERN = r"^[0-9](\.[0-9]+)?$"


def load_default_templates(spark: SparkSession) -> DataFrame:
    return create_dataframe(
        spark, TEMPLATES, StructType().add("license", "string").add("text", "string")
    )


class TemplateIndex:
    """Inverted index of L2-normalized TF-IDF vectors for the ``license, text`` templates.

    IDF is computed per license rather than per template, since the goal is to distinguish licenses. Out-of-vocabulary
    terms get the maximum IDF, because they are likely to name a license that has no template.
    """

    def __init__(self, templates: DataFrame):
        variants = templates.select("license", "text").dropna().distinct()
        variants = variants.withColumn(
            "template", struct("license", xxhash64("text").alias("form"))
        )
        terms = stored(_term_frequencies(variants, "template"), "template-terms")
        n_licenses = terms.select("template.license").distinct().count()
        idf = 1 + F.log(n_licenses / count_distinct("template.license"))
        self._rarities = with_join_hint(
            stored(terms.groupBy("term").agg(idf.alias("rarity")), "term-rarities")
        )
        self._unknown_rarity = 1 + log(max(n_licenses, 1))
        weights = self._weights(terms)
        normalized_weight = col("weight") / sqrt(
            F.sum(col("weight") ** 2).over(Window.partitionBy("template"))
        )
        self._postings = with_join_hint(
            stored(
                weights.select("template", "term", normalized_weight.alias("unit")),
                "postings",
            )
        )

    def known(self, terms: DataFrame) -> DataFrame:
        """Return the rows whose ``term`` occurs in at least one template."""
        return terms.join(self._rarities, "term", "left_semi")

    def best_matches(self, notices: DataFrame) -> DataFrame:
        """Return the closest template's ``license`` and ``cosine`` for each distinct ``notice_id, text`` row."""
        weights = self._weights(_term_frequencies(notices, "notice_id"))
        is_version = col("term").rlike(_VERSION_PATTERN)
        notice_stats = weights.groupBy("notice_id").agg(
            sqrt(F.sum(col("weight") ** 2)).alias("norm"),
            when(count("*") <= SHORT_NOTICE_TERMS, count_if(is_version))
            .otherwise(0)
            .alias("versions_needed"),
        )
        dot_products = (
            weights.withColumn("is_version", is_version)
            .join(self._postings, "term")
            .groupBy("notice_id", "template")
            .agg(
                F.sum(col("weight") * col("unit")).alias("product"),
                count_if("is_version").alias("versions"),
            )
        )
        candidates = join_summary(dot_products, notice_stats, ["notice_id"]).where(
            col("versions") >= col("versions_needed")
        )
        cosine = F.round(col("product") / col("norm"), 9)
        best_match = F.min(
            struct(-cosine, "template.license", cosine.alias("cosine"))
        ).alias("best")
        return (
            candidates.groupBy("notice_id")
            .agg(best_match)
            .select("notice_id", "best.license", "best.cosine")
        )

    def _weights(self, frequencies: DataFrame) -> DataFrame:
        weight = col("frequency") * coalesce("rarity", lit(self._unknown_rarity))
        return frequencies.join(self._rarities, "term", "left").withColumn(
            "weight", weight
        )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Match ``doc_id, path, text`` rows against ``license, text`` templates (common licenses by default).

    Returns one row per input row: ``doc_id, path, license``, the match's ``cosine``, its ``origin`` (``header``,
    ``license file`` or ``inherited``), and the ``declared_in`` path. The last four are null if no license is found.
    """
    index = TemplateIndex(templates or load_default_templates(files.sparkSession))
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    text = when(
        is_license_file | text_or_empty().rlike(_MENTION_PATTERN), text_or_empty()
    )
    rows = files.select(
        doc_id(), "path", is_license_file.alias("is_license_file"), text.alias("text")
    )
    # Give rows without a license mention distinct, non-matching join keys to avoid skewing the join onto one task.
    text_id = coalesce(
        _digest(concat(col("is_license_file").cast("string"), "text")),
        unhex(sha1("path")),
    )
    rows = stored(rows.withColumn("text_id", text_id), "mentions")

    own_licenses = join_summary(
        rows.drop("text"),
        _classify_texts(rows.dropna(subset=["text"]), index, min_cosine),
        ["text_id"],
        "left",
    )
    own_licenses = stored(
        own_licenses.withColumn("directory", regexp_extract("path", "(?s)^(.*/)?", 0)),
        "own-licenses",
    )
    has_own_license = col("license").isNotNull() & (
        col("is_firm") | col("above").isNull()
    )
    origin = when(col("is_license_file"), "license file").when(
        has_own_license, "header"
    )

    def own_or_inherited(name: str) -> Column:
        return when(has_own_license, col(name)).otherwise(col("above")[name])

    return join_summary(
        own_licenses, _resolve_inherited_licenses(own_licenses), ["directory"], "left"
    ).select(
        "doc_id",
        "path",
        own_or_inherited("license").alias("license"),
        own_or_inherited("cosine").alias("cosine"),
        origin.when(col("above").isNotNull(), "inherited").alias("origin"),
        own_or_inherited("path").alias("declared_in"),
    )


def _classify_texts(
    rows: DataFrame, index: TemplateIndex, min_cosine: float
) -> DataFrame:
    """Return ``license`` and ``cosine`` per ``text_id``, with ``is_firm`` set if it overrides an inherited license."""
    texts = stored(
        rows.select("text_id", "is_license_file", "text").dropDuplicates(["text_id"]),
        "texts",
    )
    notices = texts.where("is_license_file").select("text_id", "text")
    notices = notices.union(
        _extract_header_notices(texts.where(~col("is_license_file")), index)
    )
    notices = stored(notices.withColumn("notice_id", _digest(col("text"))), "notices")
    matches = index.best_matches(notices.dropDuplicates(["notice_id"])).where(
        col("cosine") >= min_cosine
    )
    best_match = F.min(
        struct(
            col("license") == PROPRIETARY_LICENSE, -col("cosine"), "license", "cosine"
        )
    ).alias("best")
    best_by_text = (
        join_summary(notices.drop("text"), matches, ["notice_id"])
        .groupBy("text_id")
        .agg(best_match)
    )

    is_license_file = col("is_license_file")
    matched_license = col("best.license")
    has_declaration = col("declares")
    has_file_reference = col("points")
    flagged_texts = texts.withColumns(
        {
            "declares": col("text").rlike(_DECLARATION_PATTERN),
            "points": col("text").rlike(_FILE_REFERENCE_PATTERN),
        }
    )
    is_named_license = matched_license.isNotNull() & (
        matched_license != PROPRIETARY_LICENSE
    )
    is_accepted = is_named_license | matched_license.isNotNull() & (
        is_license_file | ~(has_declaration | has_file_reference)
    )
    return join_summary(
        flagged_texts.drop("text"), best_by_text, ["text_id"], "left"
    ).select(
        "text_id",
        when(is_accepted, matched_license)
        .when(is_license_file | has_declaration | has_file_reference, UNRECOGNISED)
        .alias("license"),
        when(is_accepted, col("best.cosine")).alias("cosine"),
        (
            is_license_file | is_named_license | has_declaration & ~has_file_reference
        ).alias("is_firm"),
    )


def _extract_header_notices(texts: DataFrame, index: TemplateIndex) -> DataFrame:
    """Return ``text_id, text`` for each line that mentions a license and each block of legal text."""
    lines_with_words = F.filter(
        split("text", r"\r\n?|\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    lines = texts.select(
        "text_id", posexplode(lines_with_words).alias("number", "text")
    )
    line_key = ["text_id", "number"]
    terms = _with_terms(lines).select(
        *line_key, size("terms").alias("size"), explode("terms").alias("term")
    )
    legal_lines = (
        index.known(terms)
        .groupBy(*line_key, "size")
        .count()
        .where(col("count") >= col("size") * MIN_LEGAL_TERM_RATIO)
    )

    line_window = Window.partitionBy("text_id").orderBy("number")
    blocks = (
        join_summary(lines, legal_lines, line_key, "left_semi")
        .withColumn("opens", col("number") - lag("number").over(line_window) > 2)
        .withColumn("block", count_if("opens").over(line_window))
        .groupBy("text_id", "block")
        .agg(
            array_join(
                sort_array(collect_list(struct("number", "text")))["text"], "\n"
            ).alias("text")
        )
    )
    return (
        lines.where(col("text").rlike(_MENTION_PATTERN))
        .drop("number")
        .union(blocks.drop("block"))
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 224))


def _with_terms(texts: DataFrame) -> DataFrame:
    """Add a ``terms`` column with the unigrams and bigrams of ``text``. Versions like 2.0 are normalized to 2."""
    normalized = replace(lower("text"), lit("licence"), lit("license"))
    cleaned = regexp_replace(
        regexp_replace(normalized, _COPYRIGHT_HOLDER_PATTERN, " "),
        r"(?<=[0-9])\.0\b",
        "",
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda first, second: concat(first, lit(" "), second)
    )
    tokenized = evaluate_once(
        texts, "words", regexp_extract_all(cleaned, lit(_WORD_PATTERN), 0)
    )
    return evaluate_once(tokenized, "terms", concat("words", array_compact(bigrams)))


def _term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Return ``key, term, frequency`` using sublinear (log-scaled) term frequency."""
    terms = _with_terms(texts).select(key, explode("terms").alias("term"))
    return terms.groupBy(key, "term").agg((1 + F.log(count("*"))).alias("frequency"))


def _resolve_inherited_licenses(own_licenses: DataFrame) -> DataFrame:
    """Return the nearest license file in each ``directory`` or its ancestors, if any, as the ``above`` struct."""
    best_match = F.min(
        struct(-coalesce("cosine", lit(0)), "license", "path", "cosine")
    ).alias("above")
    directory_licenses = (
        own_licenses.where("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(best_match)
    )
    segments = regexp_extract_all("directory", lit("[^/]*/"), 0)
    depths = sequence(lit(0), size(segments))
    ancestors = transform(
        depths, lambda depth: array_join(F.slice(segments, 1, depth), "")
    )
    directory_ancestors = (
        own_licenses.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest = max_by("above", length("ancestor")).alias("above")
    return (
        join_summary(directory_ancestors, directory_licenses, ["ancestor"])
        .groupBy("directory")
        .agg(nearest)
    )

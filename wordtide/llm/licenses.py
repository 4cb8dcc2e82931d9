"""Detect the license of every file in a directory tree using only DataFrame functions.

License files and the headers of other files are matched against templates by cosine similarity of
sparse TF-IDF vectors. A file without its own license inherits one from the nearest ancestor
directory that contains a recognized license file.

A *header* is any paragraph, comment block, line or sentence that contains a license keyword. It can
appear anywhere in the text, since prose often has its license notice at the end.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    try_element_at,
    when,
)

from wordtide.llm.license_texts import TEMPLATES, LicenseTemplate
from wordtide.storage import materialize

MIN_SIMILARITY = 0.7

# A passage is a candidate license header if it contains one of these (case-insensitive).
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
)
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][^.]*|[-_].*\d)?(\.(txt|md|rst|lesser|lib))?$"
)

_TERM_PATTERN = r"[\p{L}\p{N}]+(?:(?<=\d)\.\d+)?"
_COMMENT_BLOCK_PATTERN = r"(?s:/\*.*?(?:\*/|\z))|(?m:^[ \t]*(?:#|//|--|;).*\R?)++"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the license of each file, given its ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``license_path`` (the file that declares
    the license) and ``origin`` (``license_file``, ``header`` or ``inherited``). The last four are null
    if no match reaches ``min_similarity``.

    Within a file or directory, a license grant takes precedence over a rights-reserved notice. Ties
    are broken by highest similarity, then by name. Paths are split on ``/`` and empty segments are
    ignored. A file with a null path is matched on its own headers only.
    """
    if not templates or not all(
        any(keyword in t.text.lower() for keyword in keywords) for t in templates
    ):
        raise ValueError("there must be templates, and each must hold one of the cues")
    path = col("path").cast("string")
    text = lower(col("text").cast("string"))
    parts = array_remove(split(path, "/"), "")
    is_license_file = coalesce(
        try_element_at(parts, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    normalized = files.select(
        "doc_id",
        path.alias("path"),
        F.slice(parts, 1, greatest(size(parts) - 1, lit(0))).alias("directory"),
        is_license_file.alias("is_license_file"),
        text.alias("text"),
    )
    passages = _passages(col("text"), col("is_license_file"), keywords)
    indexed = normalized.withColumns(
        {"file": monotonically_increasing_id(), "passages": passages}
    )
    file_index = materialize(indexed.drop("text"), "files")

    idf = materialize(_compute_idf(normalized, file_index.count()), "terms")
    matches = _compute_similarities(file_index, idf, templates).filter(
        col("similarity") >= min_similarity
    )
    match_rank = struct(~col("grants"), -col("similarity"), "license", "similarity")
    best_matches = materialize(
        matches.groupBy("file").agg(F.min(match_rank).alias("verdict")), "verdicts"
    )
    file_matches = file_index.drop("passages").join(best_matches, "file", "left")

    direct_match = when(col("verdict").isNotNull(), struct("verdict", "path"))
    resolved_match = coalesce(direct_match, "inherited")
    origin = when(
        direct_match.isNotNull(),
        when(col("is_license_file"), "license_file").otherwise("header"),
    ).when(col("inherited").isNotNull(), "inherited")
    return file_matches.join(
        _resolve_inherited_licenses(file_index, file_matches), "directory", "left"
    ).select(
        "doc_id",
        "path",
        resolved_match["verdict"]["license"].alias("license"),
        resolved_match["verdict"]["similarity"].alias("similarity"),
        origin.alias("origin"),
        resolved_match["path"].alias("license_path"),
    )


def _extract_terms(lowercase_text: Column) -> Column:
    """Tokenize text into alphanumeric terms, keeping a version such as ``2.0`` as one term."""
    return regexp_extract_all(lowercase_text, lit(_TERM_PATTERN), 0)


def _passages(text: Column, is_license_file: Column, keywords: Sequence[str]) -> Column:
    """Extract the distinct license headers from a text, plus the full text for a license file."""

    def has_keyword(passage: Column) -> Column:
        return array_max(array(*(passage.contains(keyword) for keyword in keywords)))

    candidates = concat(
        split(text, r"\n\s*\n"),
        regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0),
        split(text, "\n"),
        split(text, r"(?<=[.!?])\s"),
        when(is_license_file, array(text)).otherwise(array()),
    )
    return when(has_keyword(text), array_distinct(F.filter(candidates, has_keyword)))


def _compute_idf(files: DataFrame, num_files: int) -> DataFrame:
    """Compute the smoothed ``idf`` of each ``term`` over the full text of all files.

    Values are scaled so that a term found in only one file has weight 1. Those terms are omitted from
    the table, so they get the same default weight as unseen terms.
    """
    terms = files.select(
        explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )
    doc_frequencies = terms.groupBy("term").count().filter(col("count") > 1)

    def smoothed_idf(doc_frequency: Column) -> Column:
        return 1 + log((1 + num_files) / (1 + doc_frequency))

    return doc_frequencies.select(
        "term", (smoothed_idf(col("count")) / smoothed_idf(lit(1))).alias("idf")
    )


def _compute_tfidf_vectors(passages: DataFrame, idf: DataFrame) -> DataFrame:
    """Compute the normalized TF-IDF ``weight`` of each ``term`` per ``passage``, keyed by the other columns."""
    keys = [name for name in passages.columns if name != "passage"]
    terms = passages.select(
        *keys, explode(_extract_terms(col("passage"))).alias("term")
    )
    counts = terms.groupBy(*keys, "term").count()
    weight = (1 + log("count")) * coalesce("idf", lit(1.0))
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
    return counts.join(idf, "term", "left").select(
        *keys, "term", (weight / l2_norm).alias("weight")
    )


def _compute_similarities(
    file_index: DataFrame, idf: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Compute the cosine similarity of every passage and template pair that shares a term."""
    passage_vectors = _compute_tfidf_vectors(
        file_index.select("file", posexplode("passages").alias("place", "passage")), idf
    )
    # Small enough to broadcast: at most one row per word in the caller's templates.
    template_vectors = _compute_tfidf_vectors(
        _create_template_df(file_index.sparkSession, templates), idf
    )
    weight_pairs = passage_vectors.join(
        broadcast(template_vectors.withColumnRenamed("weight", "other")), "term"
    )
    cosine = F.round(F.sum(col("weight") * col("other")), 9).alias("similarity")
    return weight_pairs.groupBy("file", "place", "template", "license", "grants").agg(
        cosine
    )


def _create_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    records = [
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    schema = (
        "array<struct<template: int, license: string, text: string, grants: boolean>>"
    )
    template_df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(records)), schema))
    )
    return template_df.withColumn("passage", lower("text")).drop("text")


def _resolve_inherited_licenses(
    file_index: DataFrame, file_matches: DataFrame
) -> DataFrame:
    """Resolve the ``inherited`` license of each ``directory`` from the nearest license file in or above it."""
    license_files = file_matches.filter(
        col("is_license_file") & col("verdict").isNotNull()
    )
    by_directory = license_files.groupBy(col("directory").alias("ancestor"))
    best_matches = materialize(
        by_directory.agg(F.min(struct("verdict", "path")).alias("offer")), "offers"
    )
    directories = file_index.select("directory").dropna().distinct()
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), size("directory")))
    )
    ancestor_matches = depths.withColumn(
        "ancestor", F.slice("directory", 1, col("depth"))
    ).join(best_matches, "ancestor")
    nearest = ancestor_matches.groupBy("directory").agg(
        max_by("offer", "depth").alias("inherited")
    )
    return materialize(nearest, "inherited")

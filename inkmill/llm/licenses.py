"""Detect the license of each file using only built-in DataFrame functions.

A file's own license comes from the template that best matches one of its passages, by cosine similarity of sparse
TF-IDF vectors over unigrams and bigrams. Passages are its lines and paragraphs, plus the full text for license files. A
file without its own license inherits from the nearest license file in its folder or an ancestor folder.

Most text cannot match any template, so it is prefiltered using terms derived from the templates. A passage must contain
at least one of these terms to reach the similarity threshold, so the prefilter introduces no false negatives.
"""

import itertools
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_remove,
    array_union,
    arrays_overlap,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    expr,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    md5,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
)

from inkmill.functions.lists import optimization_barrier, bind_once
from inkmill.functions.text import or_default
from inkmill.llm.frames import materialize
from inkmill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from inkmill.operators.columns import create_literal_df, named, project, struct_of
from inkmill.operators.keyed import get_latest_per_key, lookup

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(([-_][^/.]*)?(\.(txt|md|rst|lesser))?)$"
)
MIN_COSINE = 0.6

# Mid-range default IDF for terms that appear in no template, such as a copyright holder's name.
UNKNOWN_IDF = 2.0

# Passages starting within this many lines count as the header, which takes precedence over licenses quoted later.
HEADER_LINES = 40

# After header precedence, rank license grants over all-rights-reserved over unknown, then prefer the longer match.
_RANKING_COLUMNS = ("leads", "standing", "overlap", "cosine", "license")

_WORD = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
_SPDX_TAG = "spdx-license-identifier:"

# Words at least this long are rare enough in ordinary text to serve as standalone prefilter terms.
_PREFILTER_MIN_LETTERS = 5


def _select_prefilter_terms(
    postings: Mapping[str, Row], least_cosine: float
) -> set[str]:
    """Select template terms such that a passage with none of them has no key bigram or scores below the threshold."""
    weights = {term: posting.unit_weight for term, posting in postings.items()}
    long_words = sorted(
        (
            term
            for term in weights
            if " " not in term and len(term) >= _PREFILTER_MIN_LETTERS
        ),
        key=len,
    )
    key_bigrams = sorted(
        (term for term in weights if postings[term].is_key_pair), key=len
    )
    selected, remaining = set(), dict(weights)
    for term in reversed(key_bigrams + long_words):
        if term in remaining and math.hypot(*remaining.values()) >= least_cosine - 1e-6:
            selected.add(term)
            remaining = {
                other: weight
                for other, weight in remaining.items()
                if other != term and term not in other.split()
            }
    return selected


def _build_prefilter_pattern(index_df: DataFrame, least_cosine: float) -> str:
    """Build a regex that accepts every lowercase passage that could match an indexed template."""
    vectors: dict[int, dict[str, Row]] = defaultdict(dict)
    for term, _, postings in sorted(index_df.collect()):
        for posting in postings:
            vectors[posting.template][term] = posting
    terms = sorted(
        {
            term
            for vector in vectors.values()
            for term in _select_prefilter_terms(vector, least_cosine)
        }
    )

    def build_alternation(sorted_terms: list[str]) -> str:
        def build_suffix_pattern(term: str) -> str:
            return (
                r"[^\p{L}0-9]*+".join(map(re.escape, term[1:].split(" ")))
                + "(?![a-z])" * term[-1].isalpha()
            )

        by_initial = itertools.groupby(sorted_terms, lambda term: term[0])
        return (
            "|".join(
                f"{initial}(?:{'|'.join(map(build_suffix_pattern, group))})"
                for initial, group in by_initial
            )
            or "(?!)"
        )

    numbers, words = (
        [term for term in terms if term[0].isalpha() == is_word]
        for is_word in (False, True)
    )
    return rf"(?<![a-z])(?:{build_alternation(words)})|(?=[0-9])(?:{build_alternation(numbers)})"


def _extract_candidate_passages(
    lower_text: Column, is_license_file: Column, prefilter_pattern: str
) -> Column:
    """Return an array of candidate passages, each with its `text` and whether it starts `in_header`."""
    passages = array_union(split(lower_text, r"\n"), split(lower_text, r"\n[^\S\n]*\n"))
    full_text = when(is_license_file, array(lower_text)).otherwise(array())
    candidates = array_union(
        F.filter(passages, lambda passage: passage.rlike(prefilter_pattern)), full_text
    )

    def flag_header_passages(header_length: Column) -> Column:
        def to_struct(passage: Column) -> Column:
            return struct_of(
                text=passage,
                in_header=left(lower_text, header_length + length(passage)).contains(
                    passage
                ),
            )

        return transform(candidates, to_struct)

    header = substring_index(lower_text, "\n", HEADER_LINES)
    return when(
        lower_text.rlike(prefilter_pattern),
        bind_once(length(header), flag_header_passages),
    )


def _term_frequencies(texts_df: DataFrame, key: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` for each `key` and each `term` in its lowercase `text`.

    Terms are counted within each row, as run lengths in a sorted array, to avoid a shuffle.
    """
    words_df = project(texts_df, key, words=regexp_extract_all("text", lit(_WORD), 0))
    bigrams_sql = "transform(slice(words, 2, size(words)), (word, before) -> concat(words[before], ' ', word))"
    terms_df = project(
        words_df,
        key,
        terms=optimization_barrier(expr(f"sort_array(concat(words, {bigrams_sql}))")),
    )
    run_ends_sql = "array_compact(transform(terms, (term, at) -> IF(term = get(terms, at + 1), NULL, at)))"
    tf_sql = "(last, run) -> struct(terms[last] AS term, 1 + ln(last - coalesce(get(ends, run - 1), -1)) AS tf)"
    runs_df = terms_df.withColumn("ends", optimization_barrier(expr(run_ends_sql)))
    return runs_df.selectExpr(key, f"inline(transform(ends, {tf_sql}))")


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index with each `term`, its `idf` across licenses and its template `postings`.

    A template's marker terms (`is_mark`) are the words it shares with its license ID: the name and version. Its key
    bigrams (`is_key_pair`) contain a marker term or a long word, unlike "of the". If none qualify, all bigrams are used.
    """
    template_texts = [
        (license_id, text.lower())
        for license_id, texts in templates.items()
        for text in texts
    ]
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(template_texts)
    ]
    templates_df = create_literal_df(
        spark, template_rows, "template int, license string, text string"
    )
    terms_df = _term_frequencies(templates_df, "template").join(
        templates_df.drop("text"), "template"
    )
    idf = 1 + log(
        (1 + len(templates))
        / (1 + size(collect_set("license").over(Window.partitionBy("term"))))
    )
    weighted_df = terms_df.withColumn("idf", idf).withColumn(
        "weight", col("tf") * col("idf")
    )
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    id_words = regexp_extract_all(lower("license"), lit(_WORD), 0)

    def is_marker(word: Column) -> Column:
        return arrays_overlap(id_words, array(word, concat(word, lit(".0"))))

    template_window = Window.partitionBy("template")
    is_bigram = col("term").contains(" ")
    is_distinctive = exists(
        split("term", " "),
        lambda word: is_marker(word) | (length(word) >= _PREFILTER_MIN_LETTERS),
    )
    postings_df = weighted_df.withColumns(
        {"is_mark": is_marker(col("term")), "tells": is_bigram & is_distinctive}
    ).withColumns(
        {
            "unit_weight": col("weight") / norm,
            "marks": count_if("is_mark").over(template_window),
            "is_key_pair": is_bigram
            & (col("tells") | ~bool_or("tells").over(template_window)),
        }
    )
    posting = struct(
        "template", "license", "unit_weight", "is_mark", "marks", "is_key_pair"
    )
    return materialize(
        postings_df.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))
    )


def _find_best_matches(
    passages_df: DataFrame, index_df: DataFrame, least_cosine: float
) -> DataFrame:
    """Assign a `license` to each `passage` that is similar enough to a template and shares a key bigram with it.

    Use the most similar such template whose marker terms all appear in the passage, falling back to unknown.
    """
    # Safe to broadcast: the index scales with the caller's in-memory templates, not with the corpus.
    terms_df = _term_frequencies(passages_df, "passage").join(
        broadcast(index_df), "term", "left"
    )
    weight = col("tf") * or_default("idf", UNKNOWN_IDF)
    postings_df = terms_df.select(
        "passage",
        weight.alias("weight"),
        posexplode_outer("postings").alias("at", "posting"),
    )
    # Count each term once in the passage norm by skipping all postings after the first.
    scores_df = postings_df.groupBy(
        "passage", "posting.template", "posting.license", "posting.marks"
    ).agg(
        expr("round(sum(weight * posting.unit_weight), 9) AS overlap"),
        expr("sum(IF(at > 0, 0, weight * weight)) AS squares"),
        expr("bool_or(posting.is_key_pair) AS has_pair"),
        expr("count_if(posting.is_mark) = marks AS agrees"),
    )
    top_scores_df = scores_df.groupBy("passage").agg(
        expr(
            "max(struct(overlap, license)) FILTER (WHERE has_pair AND agrees) AS named"
        ),
        expr(
            f"struct(max(overlap) FILTER (WHERE has_pair) AS overlap, '{UNKNOWN}' AS license) AS alike"
        ),
        expr("sqrt(sum(squares)) AS norm"),
    )

    def compute_cosine(match_col: str) -> Column:
        return F.round(col(f"{match_col}.overlap") / col("norm"), 6)

    best_match = coalesce(
        *(
            when(compute_cosine(match_col) >= least_cosine, col(match_col))
            for match_col in ("named", "alike")
        )
    )
    matched_df = top_scores_df.withColumn("best", best_match).filter("best IS NOT NULL")
    return project(matched_df, "passage", "best.*", cosine=compute_cosine("best"))


def _resolve_inherited_licenses(
    folders_df: DataFrame, folder_licenses_df: DataFrame
) -> DataFrame:
    """Return the license row of each `folder` or its nearest licensed ancestor, omitting folders with neither."""
    ancestors_sql = "transform(split(folder, '/'), (name, depth) -> substring_index(folder, '/', depth + 1))"
    ancestors_df = folders_df.distinct().selectExpr(
        "folder", f"posexplode({ancestors_sql}) AS (depth, ancestor)"
    )
    candidates_df = lookup(
        ancestors_df,
        folder_licenses_df.withColumnRenamed("folder", "ancestor"),
        "ancestor",
        "inner",
    )
    return get_latest_per_key(candidates_df.drop("ancestor"), "folder", "depth")


def scan_licenses(
    files_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    least_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Scan each file's `text` and return its `doc_id`, `path`, `license`, `cosine`, `origin` and `license_path`.

    `origin` is 'own' or 'inherited', and `license_path` is the file that declares the license. The last four columns
    are null if no license is found. A license file or SPDX tag that matches no template, or a notice that names a
    different license or version, yields 'unknown', which is inherited like any other license.

    Paths are slash-separated and should start with the repository name. Texts are never truncated. A null or empty
    text can only inherit a license, and a null path cannot inherit. Ties go to the alphabetically last license and
    path. Duplicate rows and null IDs are preserved, other columns are ignored, and empty input gives empty output.
    """
    index_df = _build_template_index(files_df.sparkSession, templates)
    is_license_file = or_default(col("path").rlike(LICENSE_FILE_PATTERN), False)
    folder_names = array_remove(
        split(regexp_replace("path", "(^|/)[^/]*$", ""), "/"), ""
    )
    lowercased_df = project(
        files_df,
        "doc_id",
        "path",
        text=optimization_barrier(lower("text")),
        is_license_file=is_license_file,
    )
    scanned_df = materialize(
        project(
            lowercased_df,
            "doc_id",
            "path",
            "is_license_file",
            row=monotonically_increasing_id(),
            folder=array_join(array_prepend(folder_names, ""), "/"),
            is_tagged=substring_index("text", "\n", HEADER_LINES).contains(_SPDX_TAG),
            has_text=col("text") != "",
            passages=_extract_candidate_passages(
                col("text"),
                col("is_license_file"),
                _build_prefilter_pattern(index_df, least_cosine),
            ),
        )
    )
    file_cols = "row", "path", "folder", "is_license_file"
    passages_df = scanned_df.select(*file_cols, inline("passages")).withColumn(
        "passage", md5("text")
    )
    # License texts are heavily duplicated, so deduplicate passages before scoring.
    distinct_df = passages_df.select("passage", "text").distinct()
    matched_df = lookup(
        passages_df.drop("text"),
        materialize(_find_best_matches(distinct_df, index_df, least_cosine)),
        "passage",
        "inner",
    )
    declared_df = scanned_df.filter("is_tagged OR is_license_file AND has_text")
    fallback_df = project(
        declared_df, *file_cols, in_header="is_tagged", license=lit(UNKNOWN)
    )
    rank_cols = {
        "leads": expr(f"in_header AND license != '{ALL_RIGHTS_RESERVED}'"),
        "standing": expr(
            f"CASE license WHEN '{UNKNOWN}' THEN 0 WHEN '{ALL_RIGHTS_RESERVED}' THEN 1 ELSE 2 END"
        ),
    }
    candidates_df = matched_df.unionByName(
        fallback_df, allowMissingColumns=True
    ).withColumns(rank_cols)
    file_licenses_df = materialize(
        get_latest_per_key(candidates_df, "row", _RANKING_COLUMNS)
    )

    folder_licenses_df = get_latest_per_key(
        file_licenses_df.filter("is_license_file"),
        "folder",
        [*_RANKING_COLUMNS, "path"],
    )
    inherited_df = _resolve_inherited_licenses(
        scanned_df.select("folder"),
        folder_licenses_df.select("folder", "license", "cosine", "path"),
    )

    def build_license_struct(origin: str) -> Column:
        return struct(
            "license", "cosine", *named(origin=lit(origin), license_path="path")
        ).alias(origin)

    result_df = scanned_df.join(
        file_licenses_df.select("row", build_license_struct("own")), "row", "left"
    )
    result_df = lookup(
        result_df.drop("passages"),
        inherited_df.select("folder", build_license_struct("inherited")),
        "folder",
    )
    return project(
        result_df, "doc_id", "path", found=coalesce("own", "inherited")
    ).select("doc_id", "path", "found.*")

"""SQL fragments used by the reference SQL texts of the jobs (DuckDB dialect).

They restate, in plain SQL, the rules the Spark jobs implement with Column
expressions: how a count text is read, how label sentiment is scored, which
document is current, and how hash buckets are formed.
"""

from __future__ import annotations

from viewlens.functions.labels import NEGATIVE_TERMS, POSITIVE_TERMS

DECIMAL_REGEX = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def count_sql(expr: str) -> str:
    """A count text read as a finite decimal number, else NULL."""
    t = strip_sql(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_REGEX}') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _hits(var: str, terms) -> str:
    return " OR ".join(f"contains(lower({var}), '{t}')" for t in terms)


def lexicon_count_sql(labels: str, terms) -> str:
    return f"CAST(len(list_filter({labels}, lambda x: {_hits('x', terms)})) AS INTEGER)"


def has_null_label_sql(labels: str) -> str:
    return f"(len(list_filter({labels}, lambda x: x IS NULL)) > 0)"


def sentiment_sql(labels: str) -> str:
    pos = lexicon_count_sql(labels, POSITIVE_TERMS)
    neg = lexicon_count_sql(labels, NEGATIVE_TERMS)
    return (
        f"(CASE WHEN {labels} IS NULL OR {has_null_label_sql(labels)} OR ({pos} + {neg}) = 0 "
        f"THEN 0.0 ELSE CAST({pos} - {neg} AS DOUBLE) / ({pos} + {neg}) END)"
    )


def norm_label_sql(var: str) -> str:
    return f"lower({strip_sql(var)})"


def bucket_sql(key: str, prefix: str, buckets: int) -> str:
    return f"CAST(('0x' || substr(md5('{prefix}' || {key}), 1, 8))::BIGINT % {buckets} AS INTEGER)"


def ratio_sql(numerator: str, views: str) -> str:
    return f"(CASE WHEN {views} > 0 AND {numerator} IS NOT NULL THEN {numerator} / {views} ELSE 0.0 END)"


# The current document of each video: latest fetched_at, then loaded_at, then _id.
CURRENT_DOCS_SQL = """
SELECT * FROM video_docs WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST,
                           loaded_at DESC NULLS LAST, _id DESC) = 1
"""

VIEWS = count_sql("statistics.viewCount")
LIKES = count_sql("statistics.likeCount")
COMMENTS = count_sql("statistics.commentCount")

# Feature rows of every stored document, counts filled with zero.
FEATURE_ROWS_SQL = f"""
SELECT _id, id,
       coalesce({VIEWS}, 0.0) AS viewCount,
       coalesce({LIKES}, 0.0) AS likeCount,
       coalesce({COMMENTS}, 0.0) AS commentCount,
       {sentiment_sql('analysis.labels')} AS sentiment_score
FROM video_docs
"""

FEATURES_SQL = f"""
SELECT _id, viewCount, likeCount, commentCount, sentiment_score,
       {ratio_sql('likeCount', 'viewCount')} AS like_view_ratio,
       {ratio_sql('commentCount', 'viewCount')} AS comment_view_ratio,
       coalesce(id, _id) AS split_key,
       {bucket_sql('coalesce(id, _id)', '42:', 100)} >= 80 AS is_test
FROM ({FEATURE_ROWS_SQL})
"""

"""Declared schemas for stored documents, harvested pages and export files."""

from __future__ import annotations

_THUMB = "STRUCT<url: STRING, width: INT, height: INT>"

SNIPPET_DDL = (
    "STRUCT<publishedAt: STRING, channelId: STRING, channelTitle: STRING, title: STRING, "
    "description: STRING, tags: ARRAY<STRING>, categoryId: STRING, defaultLanguage: STRING, "
    f"thumbnails: STRUCT<default: {_THUMB}, high: {_THUMB}>>"
)
STATISTICS_DDL = "STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>"
COLOR_DDL = "STRUCT<red: DOUBLE, green: DOUBLE, blue: DOUBLE>"
ANALYSIS_DDL = (
    "STRUCT<labels: ARRAY<STRING>, text: STRING, num_faces: INT, "
    f"dominant_colors: ARRAY<{COLOR_DDL}>>"
)

# One stored document of the collection.
VIDEO_DOC_DDL = (
    f"_id STRING, id STRING, snippet {SNIPPET_DDL}, statistics {STATISTICS_DDL}, "
    f"analysis {ANALYSIS_DDL}, fetched_at TIMESTAMP, loaded_at TIMESTAMP, source_file STRING"
)

# One video item of a harvested video-list page.  Counts are read as text so
# that JSON numbers and numeric strings are both kept as written.
PAGE_ITEM_DDL = (
    f"STRUCT<kind: STRING, etag: STRING, id: STRING, snippet: {SNIPPET_DDL}, "
    f"statistics: {STATISTICS_DDL}>"
)
PAGE_DDL = (
    "STRUCT<kind: STRING, etag: STRING, nextPageToken: STRING, "
    "pageInfo: STRUCT<totalResults: BIGINT, resultsPerPage: BIGINT>, "
    f"items: ARRAY<{PAGE_ITEM_DDL}>>"
)

# One document of an export file: a page item plus its fetch time and analysis.
# ``_id`` is read as text: a plain id stays as written and an extended-JSON
# object such as {"$oid": "..."} arrives as its JSON text.
EXPORT_DOC_DDL = (
    f"STRUCT<_id: STRING, kind: STRING, etag: STRING, id: STRING, snippet: {SNIPPET_DDL}, "
    f"statistics: {STATISTICS_DDL}, fetchedAt: STRING, fetched_at: STRING, analysis: {ANALYSIS_DDL}>"
)
EXPORT_FILE_DDL = f"ARRAY<{EXPORT_DOC_DDL}>"

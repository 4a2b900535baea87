"""DuckDB reference SQL for the review jobs, over views named as the tables.

These statements state independently, in plain SQL, what the jobs in
``parsing``, ``statistics``, ``trees`` and ``saved_trees`` return; the tests
run both and compare. Integer parsing is guarded by a regular expression in
SQL too, since a bare cast accepts more than the review format allows.
"""

from __future__ import annotations

from treeframe.operators.lines import REVIEW_HEADER

# Record fields, parsed integers and features of every record of review_lines.
REVIEW_RECORDS_CTE = r"""
lines AS (
  SELECT file_name, line_no, line, string_split(line, chr(9)) AS f FROM review_lines
), recs AS (
  SELECT file_name, line_no, line, f FROM lines
  WHERE line <> '__HEADER__' AND len(f) >= 14
), parsed AS (
  SELECT file_name, line_no, f[3] AS review_id, f[1] AS marketplace, f[7] AS product_category,
         f[8] AS star_rating, f[9] AS helpful_votes, f[10] AS total_votes, f[11] AS vine_flag,
         f[12] AS verified_flag, f[14] AS review_body,
         CASE WHEN len(f) >= 15 THEN f[15] END AS review_date_text,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS star_i,
         CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS helpful_i,
         CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS total_i,
         CAST(length(f[14]) + length(regexp_replace(f[14], '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS BIGINT) AS body_length
  FROM recs
), feats AS (
  SELECT *,
         verified_flag IN ('y', 'Y') AS verified,
         vine_flag IN ('y', 'Y') AS vine,
         CAST(CASE WHEN body_length < 100 THEN 1 WHEN body_length < 300 THEN 2 ELSE 3 END AS INTEGER) AS body_bucket,
         CAST(CASE WHEN coalesce(star_i, 5) = 1 THEN 1 WHEN coalesce(star_i, 5) = 5 THEN 5 ELSE 2 END AS INTEGER) AS star_bucket,
         coalesce(total_i <> 0 AND CAST(helpful_i AS DOUBLE) / total_i > 0.5, false) AS helpful,
         substr(md5('42:' || f_review_id), 1, 8) < 'b3333333' AS is_train,
         CASE WHEN regexp_full_match(review_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(TRY_STRPTIME(review_date_text, '%Y-%m-%d') AS DATE) END AS review_date
  FROM (SELECT *, review_id AS f_review_id FROM parsed)
)
""".replace("__HEADER__", REVIEW_HEADER.replace("\t", "' || chr(9) || '"))


def _with(body: str) -> str:
    return "WITH " + REVIEW_RECORDS_CTE.strip() + "\n" + body


REVIEW_FEATURES_SQL = _with(
    "SELECT file_name, line_no, review_id, verified, vine, body_bucket, star_bucket, helpful FROM feats"
)

INT_OR_DEFAULT_SQL = _with(
    """SELECT file_name, line_no, coalesce(star_i, 5) AS star_value, coalesce(helpful_i, 0) AS helpful_votes_value,
       coalesce(total_i, 0) AS total_votes_value FROM feats"""
)

FLAG_TO_BOOLEAN_SQL = _with("SELECT file_name, line_no, vine, verified FROM feats")

STAR_BUCKET_SQL = _with("SELECT file_name, line_no, star_rating, star_bucket FROM feats")

HELPFUL_LABEL_SQL = _with("SELECT file_name, line_no, helpful FROM feats")

LENGTH_BUCKET_SQL = _with("SELECT file_name, line_no, body_length, body_bucket FROM feats")

BRANCH_FILTER_SQL = _with(
    "SELECT file_name, line_no, review_id, verified, vine, star_bucket, helpful FROM feats WHERE body_bucket = 3"
)

TRAIN_TEST_SPLIT_SQL = _with("SELECT file_name, line_no, review_id, is_train FROM feats")

COMPRESSED_TRAINING_COUNTS_SQL = _with(
    """SELECT verified, vine, body_bucket, star_bucket, helpful, CAST(count(*) AS BIGINT) AS n_rows
       FROM feats WHERE is_train GROUP BY ALL"""
)

TEXT_SCAN_SQL = "SELECT file_name, line_no, line FROM review_lines"

DROP_HEADER_SQL = _with("SELECT file_name, line_no, line FROM lines WHERE line <> '" + REVIEW_HEADER.replace("\t", "' || chr(9) || '") + "'")

TSV_PROJECT_SQL = _with(
    """SELECT file_name, line_no, star_rating, helpful_votes, total_votes, vine_flag AS vine,
       verified_flag AS verified_purchase, review_body FROM feats"""
)

MALFORMED_LINE_QUARANTINE_SQL = _with(
    """SELECT file_name, line_no, line, CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN line = '' THEN 'blank' ELSE 'short' END AS reason
       FROM lines WHERE line <> '""" + REVIEW_HEADER.replace("\t", "' || chr(9) || '") + "' AND len(f) < 14"
)

PARSE_OUTCOME_PROFILE_SQL = _with(
    """SELECT
      (SELECT count(*) FROM feats) AS n_records,
      (SELECT count(*) FROM feats WHERE star_i IS NULL) AS n_rating_unparsable,
      (SELECT count(*) FROM feats WHERE star_i IS NOT NULL AND star_i NOT IN (1, 5)) AS n_rating_other,
      (SELECT count(*) FROM feats WHERE helpful_i IS NULL OR total_i IS NULL) AS n_votes_unparsable,
      (SELECT count(*) FROM feats WHERE helpful_i IS NOT NULL AND total_i = 0) AS n_total_zero,
      (SELECT count(*) FROM feats WHERE helpful_i IS NOT NULL AND total_i <> 0
                                    AND 2 * CAST(helpful_i AS BIGINT) = total_i) AS n_ratio_half,
      (SELECT count(*) FROM feats WHERE body_length = 100) AS n_body_100,
      (SELECT count(*) FROM feats WHERE body_length = 300) AS n_body_300,
      (SELECT count(*) FROM feats WHERE vine_flag NOT IN ('Y', 'N') OR verified_flag NOT IN ('Y', 'N')) AS n_flag_other,
      (SELECT count(*) FROM lines WHERE line <> '""" + REVIEW_HEADER.replace("\t", "' || chr(9) || '") + """' AND len(f) < 14) AS n_malformed,
      (SELECT count(*) FROM lines WHERE line = '""" + REVIEW_HEADER.replace("\t", "' || chr(9) || '") + """') AS n_header"""
)

# (attribute, value) of the two raw categorical fields of every record.
_RAW_ATTRIBUTES = """raw AS (
  SELECT 'marketplace' AS attribute, marketplace AS value FROM feats
  UNION ALL SELECT 'product_category', product_category FROM feats
)"""

DOMAIN_INFERENCE_SQL = _with(
    ", " + _RAW_ATTRIBUTES + """
SELECT attribute, value,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY value) AS INTEGER) AS ordinal,
       CAST(n AS BIGINT) AS n_rows
FROM (SELECT attribute, value, count(*) AS n FROM raw GROUP BY ALL)"""
)

OUT_OF_DOMAIN_VALUES_SQL = _with(
    ", " + _RAW_ATTRIBUTES + """
SELECT attribute, value, CAST(count(*) AS BIGINT) AS n_rows FROM raw r
WHERE NOT EXISTS (SELECT 1 FROM attribute_domains d WHERE d.preset = 'review_wide'
                  AND d.attribute = r.attribute AND d.value = r.value)
GROUP BY ALL"""
)

# Feature rows unpivoted to (attribute, value-as-text, helpful).
_LONG = """long AS (
  SELECT 'verified' AS attribute, CAST(verified AS VARCHAR) AS value, helpful FROM feats
  UNION ALL SELECT 'vine', CAST(vine AS VARCHAR), helpful FROM feats
  UNION ALL SELECT 'body_bucket', CAST(body_bucket AS VARCHAR), helpful FROM feats
  UNION ALL SELECT 'star_bucket', CAST(star_bucket AS VARCHAR), helpful FROM feats
), dom AS (
  SELECT attribute, value, ordinal FROM attribute_domains WHERE preset = 'review' AND role = 'feature'
)"""

CLASS_DISTRIBUTION_SQL = _with(
    """, labels AS (SELECT * FROM (VALUES (true), (false)) t(helpful))
SELECT l.helpful, CAST(count(f.helpful) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM feats) AS BIGINT) AS n_total,
       count(f.helpful) / nullif((SELECT count(*) FROM feats), 0) AS share
FROM labels l LEFT JOIN feats f ON f.helpful = l.helpful GROUP BY l.helpful"""
)

VALUE_COUNTS_SQL = _with(
    ", " + _LONG + """
SELECT d.attribute, d.value, d.ordinal, CAST(count(l.attribute) AS BIGINT) AS n_rows
FROM dom d LEFT JOIN long l ON l.attribute = d.attribute AND l.value = d.value
GROUP BY d.attribute, d.value, d.ordinal"""
)

CONTINGENCY_COUNTS_SQL = _with(
    ", " + _LONG + """, cells AS (
  SELECT d.attribute, d.value, y.helpful FROM dom d, (VALUES (true), (false)) y(helpful)
), counted AS (
  SELECT c.attribute, c.value, c.helpful, CAST(count(l.attribute) AS BIGINT) AS n_rows
  FROM cells c LEFT JOIN long l ON l.attribute = c.attribute AND l.value = c.value AND l.helpful = c.helpful
  GROUP BY c.attribute, c.value, c.helpful
)
SELECT attribute, value, helpful, n_rows, CAST(sum(n_rows) OVER (PARTITION BY attribute, value) AS BIGINT) AS n_value,
       n_rows / nullif(sum(n_rows) OVER (PARTITION BY attribute, value), 0) AS share
FROM counted"""
)

ENTROPY_SQL = _with(
    """, t AS (SELECT count(*) AS n, count(*) FILTER (WHERE helpful) AS h FROM feats)
SELECT CAST(n AS BIGINT) AS n_rows, CAST(h AS BIGINT) AS n_helpful,
       CASE WHEN n > 0 THEN
         (CASE WHEN h > 0 THEN -(h / n) * log2(h / n) ELSE 0 END)
         + (CASE WHEN n - h > 0 THEN -((n - h) / n) * log2((n - h) / n) ELSE 0 END) END AS entropy
FROM t"""
)

# Gain and rank of each feature per group g, over declared values only.
_GAINS = """, grouped AS (
  SELECT __GROUP__ AS g, * FROM feats
), glong AS (
  SELECT g, 'verified' AS attribute, CAST(verified AS VARCHAR) AS value, helpful FROM grouped
  UNION ALL SELECT g, 'vine', CAST(vine AS VARCHAR), helpful FROM grouped
  UNION ALL SELECT g, 'body_bucket', CAST(body_bucket AS VARCHAR), helpful FROM grouped
  UNION ALL SELECT g, 'star_bucket', CAST(star_bucket AS VARCHAR), helpful FROM grouped
), dom AS (
  SELECT attribute, value FROM attribute_domains WHERE preset = 'review' AND role = 'feature'
), node AS (
  SELECT g, count(*) AS n, count(*) FILTER (WHERE helpful) AS h FROM grouped GROUP BY g
), node_h AS (
  SELECT g, n, (CASE WHEN h > 0 THEN -(h / n) * log2(h / n) ELSE 0 END)
             + (CASE WHEN n - h > 0 THEN -((n - h) / n) * log2((n - h) / n) ELSE 0 END) AS entropy
  FROM node
), vy AS (
  SELECT g, attribute, value, helpful, count(*) AS n_vy FROM glong l
  WHERE EXISTS (SELECT 1 FROM dom d WHERE d.attribute = l.attribute AND d.value = l.value)
  GROUP BY ALL
), terms AS (
  SELECT g, attribute, n_vy, sum(n_vy) OVER (PARTITION BY g, attribute, value) AS n_v FROM vy
), cond AS (
  SELECT g, attribute, sum(-n_vy * log2(n_vy / n_v)) AS s FROM terms GROUP BY ALL
), feats4 AS (
  SELECT * FROM (VALUES ('verified', 1), ('vine', 2), ('body_bucket', 3), ('star_bucket', 4)) t(attribute, pos)
), gains AS (
  SELECT h.g, f.attribute, f.pos, h.n, h.entropy, coalesce(c.s, 0) / h.n AS conditional_entropy,
         h.entropy - coalesce(c.s, 0) / h.n AS gain
  FROM node_h h CROSS JOIN feats4 f LEFT JOIN cond c ON c.g IS NOT DISTINCT FROM h.g AND c.attribute = f.attribute
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY g ORDER BY round(gain, 12) DESC, pos) AS INTEGER) AS rank FROM gains
)"""


def _gains(group: str, select: str) -> str:
    return _with(_GAINS.replace("__GROUP__", group) + "\n" + select)


CONDITIONAL_ENTROPY_SQL = _gains("0", "SELECT attribute, conditional_entropy FROM ranked")
INFORMATION_GAIN_SQL = _gains("0", "SELECT attribute, gain, rank FROM ranked")
BEST_SPLIT_SQL = _gains("0", "SELECT attribute, gain FROM ranked WHERE rank = 1")
GAIN_BY_MARKETPLACE_SQL = _gains(
    "marketplace", "SELECT g AS marketplace, attribute, CAST(n AS BIGINT) AS n_rows, gain, rank FROM ranked"
)
GAIN_BY_CATEGORY_SQL = _gains(
    "product_category", "SELECT g AS product_category, attribute, CAST(n AS BIGINT) AS n_rows, gain, rank FROM ranked"
)
GAIN_BY_REVIEW_YEAR_SQL = _gains(
    "CAST(year(review_date) AS INTEGER)",
    "SELECT g AS review_year, attribute, CAST(n AS BIGINT) AS n_rows, gain, rank FROM ranked",
)

MAJORITY_CLASS_SQL = _with(
    """, t AS (SELECT count(*) FILTER (WHERE helpful) AS h, count(*) FILTER (WHERE NOT helpful) AS nh FROM feats)
SELECT CASE WHEN h + nh = 0 THEN NULL ELSE h >= nh END AS helpful,
       CAST(CASE WHEN h >= nh THEN h ELSE nh END AS BIGINT) AS n_rows FROM t"""
)

LABEL_RATE_BY_ARRIVAL_MONTH_SQL = _with(
    """, m AS (
  SELECT strftime(timezone('UTC', f.modified_at), '%Y-%m') AS arrival_month, r.file_name, r.helpful
  FROM feats r JOIN review_files f ON f.file_name = r.file_name
), a AS (
  SELECT arrival_month, count(DISTINCT file_name) AS n_files, count(*) AS n_records,
         count(*) FILTER (WHERE helpful) AS n_helpful FROM m GROUP BY arrival_month
)
SELECT arrival_month, CAST(n_files AS BIGINT) AS n_files, CAST(n_records AS BIGINT) AS n_records,
       CAST(n_helpful AS BIGINT) AS n_helpful, n_helpful / n_records AS helpful_share,
       (CASE WHEN n_helpful > 0 THEN -(n_helpful / n_records) * log2(n_helpful / n_records) ELSE 0 END)
       + (CASE WHEN n_records - n_helpful > 0
               THEN -((n_records - n_helpful) / n_records) * log2((n_records - n_helpful) / n_records) ELSE 0 END) AS entropy
FROM a"""
)

SAVED_TREE_RULES_SQL = """
WITH RECURSIVE up AS (
  SELECT t.tree_id, t.node_id AS leaf_id, t.kind, t.prediction, t.node_id AS cur, t.parent_id AS parent,
         t.branch_value, CAST([] AS VARCHAR[]) AS conds
  FROM saved_trees t WHERE t.kind IN ('leaf', 'empty')
  UNION ALL
  SELECT u.tree_id, u.leaf_id, u.kind, u.prediction, p.node_id, p.parent_id, p.branch_value,
         list_prepend(p.split_attribute || '=' || u.branch_value, u.conds)
  FROM up u JOIN saved_trees p ON p.tree_id = u.tree_id AND p.node_id = u.parent
)
SELECT tree_id, leaf_id AS node_id, kind, CAST(len(conds) AS INTEGER) AS depth,
       CASE WHEN list_contains(list_transform(conds, lambda c: c IS NULL), true) THEN NULL ELSE array_to_string(conds, ' AND ') END AS rule,
       prediction
FROM up WHERE parent IS NULL
"""

DOCUMENT_QUALITY_GAINS_SQL = r"""
WITH rows AS (
  SELECT d.lang, d.source,
         CASE WHEN d.text IS NULL THEN NULL
              WHEN length(d.text) + length(regexp_replace(d.text, '[^\x{10000}-\x{10FFFF}]', '', 'g')) < 100 THEN 1
              WHEN length(d.text) + length(regexp_replace(d.text, '[^\x{10000}-\x{10FFFF}]', '', 'g')) < 300 THEN 2
              ELSE 3 END AS text_bucket,
         l.quality
  FROM documents d JOIN labels l ON l.doc_id = d.doc_id WHERE l.quality IS NOT NULL
), long AS (
  SELECT 'lang' AS attribute, 1 AS pos, lang AS value, quality FROM rows
  UNION ALL SELECT 'source', 2, source, quality FROM rows
  UNION ALL SELECT 'text_bucket', 3, CAST(text_bucket AS VARCHAR), quality FROM rows
), n AS (SELECT count(*) AS n FROM rows
), hq AS (SELECT quality, count(*) AS c FROM rows GROUP BY quality
), h AS (SELECT sum(-(c / (SELECT n FROM n)) * log2(c / (SELECT n FROM n))) AS entropy FROM hq
), vy AS (SELECT attribute, pos, value, quality, count(*) AS n_vy FROM long GROUP BY ALL
), terms AS (SELECT attribute, pos, n_vy, sum(n_vy) OVER (PARTITION BY attribute, value) AS n_v FROM vy
), cond AS (SELECT attribute, pos, sum(-n_vy * log2(n_vy / n_v)) / (SELECT n FROM n) AS ce FROM terms GROUP BY ALL
)
SELECT attribute, CAST((SELECT n FROM n) AS BIGINT) AS n_rows, (SELECT entropy FROM h) - ce AS gain,
       CAST(row_number() OVER (ORDER BY round((SELECT entropy FROM h) - ce, 12) DESC, pos) AS INTEGER) AS rank
FROM cond
"""


# Every record scored by every published tree: a walk from the root, unrolled
# to eight steps (deeper than any published tree), taking the smallest child
# whose branch value equals the record's value of the split attribute.
_SCORED = """, trees AS (SELECT DISTINCT * FROM saved_trees
), roots AS (SELECT tree_id, min(node_id) AS node_id FROM trees WHERE parent_id IS NULL GROUP BY tree_id
), edges AS (SELECT tree_id, parent_id, branch_value, min(node_id) AS child FROM trees
             WHERE parent_id IS NOT NULL GROUP BY ALL
), info AS (SELECT DISTINCT tree_id, node_id, kind, split_attribute, prediction FROM trees
), s0 AS (SELECT f.file_name, f.line_no, f.verified, f.vine, f.body_bucket, f.star_bucket, f.helpful,
                 f.review_date, r.tree_id, r.node_id FROM feats f CROSS JOIN roots r
), s1 AS (
  SELECT s.* REPLACE (coalesce(e.child, s.node_id) AS node_id)
  FROM s0 s
  LEFT JOIN info i ON i.tree_id = s.tree_id AND i.node_id = s.node_id
  LEFT JOIN edges e ON e.tree_id = s.tree_id AND e.parent_id = s.node_id AND i.kind = 'split'
       AND e.branch_value = CASE i.split_attribute
             WHEN 'verified' THEN CAST(s.verified AS VARCHAR) WHEN 'vine' THEN CAST(s.vine AS VARCHAR)
             WHEN 'body_bucket' THEN CAST(s.body_bucket AS VARCHAR) WHEN 'star_bucket' THEN CAST(s.star_bucket AS VARCHAR) END
),
s2 AS (
  SELECT s.* REPLACE (coalesce(e.child, s.node_id) AS node_id)
  FROM s1 s
  LEFT JOIN info i ON i.tree_id = s.tree_id AND i.node_id = s.node_id
  LEFT JOIN edges e ON e.tree_id = s.tree_id AND e.parent_id = s.node_id AND i.kind = 'split'
       AND e.branch_value = CASE i.split_attribute
             WHEN 'verified' THEN CAST(s.verified AS VARCHAR) WHEN 'vine' THEN CAST(s.vine AS VARCHAR)
             WHEN 'body_bucket' THEN CAST(s.body_bucket AS VARCHAR) WHEN 'star_bucket' THEN CAST(s.star_bucket AS VARCHAR) END
),
s3 AS (
  SELECT s.* REPLACE (coalesce(e.child, s.node_id) AS node_id)
  FROM s2 s
  LEFT JOIN info i ON i.tree_id = s.tree_id AND i.node_id = s.node_id
  LEFT JOIN edges e ON e.tree_id = s.tree_id AND e.parent_id = s.node_id AND i.kind = 'split'
       AND e.branch_value = CASE i.split_attribute
             WHEN 'verified' THEN CAST(s.verified AS VARCHAR) WHEN 'vine' THEN CAST(s.vine AS VARCHAR)
             WHEN 'body_bucket' THEN CAST(s.body_bucket AS VARCHAR) WHEN 'star_bucket' THEN CAST(s.star_bucket AS VARCHAR) END
),
s4 AS (
  SELECT s.* REPLACE (coalesce(e.child, s.node_id) AS node_id)
  FROM s3 s
  LEFT JOIN info i ON i.tree_id = s.tree_id AND i.node_id = s.node_id
  LEFT JOIN edges e ON e.tree_id = s.tree_id AND e.parent_id = s.node_id AND i.kind = 'split'
       AND e.branch_value = CASE i.split_attribute
             WHEN 'verified' THEN CAST(s.verified AS VARCHAR) WHEN 'vine' THEN CAST(s.vine AS VARCHAR)
             WHEN 'body_bucket' THEN CAST(s.body_bucket AS VARCHAR) WHEN 'star_bucket' THEN CAST(s.star_bucket AS VARCHAR) END
),
s5 AS (
  SELECT s.* REPLACE (coalesce(e.child, s.node_id) AS node_id)
  FROM s4 s
  LEFT JOIN info i ON i.tree_id = s.tree_id AND i.node_id = s.node_id
  LEFT JOIN edges e ON e.tree_id = s.tree_id AND e.parent_id = s.node_id AND i.kind = 'split'
       AND e.branch_value = CASE i.split_attribute
             WHEN 'verified' THEN CAST(s.verified AS VARCHAR) WHEN 'vine' THEN CAST(s.vine AS VARCHAR)
             WHEN 'body_bucket' THEN CAST(s.body_bucket AS VARCHAR) WHEN 'star_bucket' THEN CAST(s.star_bucket AS VARCHAR) END
),
s6 AS (
  SELECT s.* REPLACE (coalesce(e.child, s.node_id) AS node_id)
  FROM s5 s
  LEFT JOIN info i ON i.tree_id = s.tree_id AND i.node_id = s.node_id
  LEFT JOIN edges e ON e.tree_id = s.tree_id AND e.parent_id = s.node_id AND i.kind = 'split'
       AND e.branch_value = CASE i.split_attribute
             WHEN 'verified' THEN CAST(s.verified AS VARCHAR) WHEN 'vine' THEN CAST(s.vine AS VARCHAR)
             WHEN 'body_bucket' THEN CAST(s.body_bucket AS VARCHAR) WHEN 'star_bucket' THEN CAST(s.star_bucket AS VARCHAR) END
),
s7 AS (
  SELECT s.* REPLACE (coalesce(e.child, s.node_id) AS node_id)
  FROM s6 s
  LEFT JOIN info i ON i.tree_id = s.tree_id AND i.node_id = s.node_id
  LEFT JOIN edges e ON e.tree_id = s.tree_id AND e.parent_id = s.node_id AND i.kind = 'split'
       AND e.branch_value = CASE i.split_attribute
             WHEN 'verified' THEN CAST(s.verified AS VARCHAR) WHEN 'vine' THEN CAST(s.vine AS VARCHAR)
             WHEN 'body_bucket' THEN CAST(s.body_bucket AS VARCHAR) WHEN 'star_bucket' THEN CAST(s.star_bucket AS VARCHAR) END
),
s8 AS (
  SELECT s.* REPLACE (coalesce(e.child, s.node_id) AS node_id)
  FROM s7 s
  LEFT JOIN info i ON i.tree_id = s.tree_id AND i.node_id = s.node_id
  LEFT JOIN edges e ON e.tree_id = s.tree_id AND e.parent_id = s.node_id AND i.kind = 'split'
       AND e.branch_value = CASE i.split_attribute
             WHEN 'verified' THEN CAST(s.verified AS VARCHAR) WHEN 'vine' THEN CAST(s.vine AS VARCHAR)
             WHEN 'body_bucket' THEN CAST(s.body_bucket AS VARCHAR) WHEN 'star_bucket' THEN CAST(s.star_bucket AS VARCHAR) END
), scored AS (
  SELECT s.tree_id, s.file_name, s.line_no, s.node_id, s.review_date, s.helpful,
         CASE WHEN i.kind = 'leaf' THEN i.prediction END AS prediction
  FROM s8 s LEFT JOIN info i ON i.tree_id = s.tree_id AND i.node_id = s.node_id
)"""

SCORED_REVIEW_EXPORT_SQL = _with(
    _SCORED + """
SELECT tree_id, file_name, line_no, node_id, prediction, coalesce(prediction = helpful, false) AS is_correct FROM scored"""
)

SAVED_TREE_ACCURACY_SQL = _with(
    _SCORED + """, acc AS (
  SELECT tree_id, count(*) AS n_rows, count(*) FILTER (WHERE prediction IS NULL) AS n_abstain,
         count(*) FILTER (WHERE prediction = helpful) AS n_correct FROM scored GROUP BY tree_id
)
SELECT t.tree_id, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(n_abstain, 0) AS BIGINT) AS n_abstain,
       CAST(coalesce(n_correct, 0) AS BIGINT) AS n_correct, 100.0 * n_correct / nullif(n_rows, 0) AS accuracy_pct
FROM (SELECT DISTINCT tree_id FROM saved_trees) t LEFT JOIN acc USING (tree_id)"""
)

SAVED_TREE_ACCURACY_BY_MONTH_SQL = _with(
    _SCORED + """
SELECT tree_id, strftime(review_date, '%Y-%m') AS review_month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE prediction = helpful) AS BIGINT) AS n_correct,
       100.0 * count(*) FILTER (WHERE prediction = helpful) / count(*) AS accuracy_pct
FROM scored GROUP BY ALL"""
)


# Terminal nodes with their rules, joined to the records each node receives.
SAVED_TREE_RULE_COVERAGE_SQL = (
    "WITH RECURSIVE "
    + REVIEW_RECORDS_CTE.strip()
    + _SCORED
    + """, up AS (
  SELECT t.tree_id, t.node_id AS leaf_id, t.kind, t.prediction, t.parent_id AS parent,
         t.branch_value, CAST([] AS VARCHAR[]) AS conds
  FROM saved_trees t WHERE t.kind IN ('leaf', 'empty')
  UNION ALL
  SELECT u.tree_id, u.leaf_id, u.kind, u.prediction, p.parent_id, p.branch_value,
         list_prepend(p.split_attribute || '=' || u.branch_value, u.conds)
  FROM up u JOIN saved_trees p ON p.tree_id = u.tree_id AND p.node_id = u.parent
), rule_rows AS (
  SELECT tree_id, leaf_id AS node_id, kind, prediction,
         CASE WHEN list_contains(list_transform(conds, lambda c: c IS NULL), true) THEN NULL
              ELSE array_to_string(conds, ' AND ') END AS rule
  FROM up WHERE parent IS NULL
), reached AS (
  SELECT tree_id, node_id, count(*) AS n_rows, count(*) FILTER (WHERE prediction = helpful) AS n_correct
  FROM scored GROUP BY ALL
)
SELECT coalesce(r.tree_id, c.tree_id) AS tree_id, coalesce(r.node_id, c.node_id) AS node_id,
       coalesce(r.kind, 'split') AS kind, r.rule, r.prediction,
       CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(c.n_correct, 0) AS BIGINT) AS n_correct,
       100.0 * c.n_correct / nullif(c.n_rows, 0) AS accuracy_pct
FROM rule_rows r FULL JOIN reached c ON c.tree_id = r.tree_id AND c.node_id = r.node_id"""
)

DUPLICATE_REVIEW_PROFILE_SQL = _with(
    """, per_id AS (
  SELECT review_id, count(*) AS n, CASE WHEN bool_or(is_train) THEN 'train' ELSE 'test' END AS side
  FROM feats GROUP BY review_id
), sides AS (SELECT * FROM (VALUES ('train'), ('test')) t(side))
SELECT s.side, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_records, CAST(count(p.review_id) AS BIGINT) AS n_ids,
       CAST(count(p.review_id) FILTER (WHERE p.n > 1) AS BIGINT) AS n_repeated_ids,
       CAST(coalesce(sum(p.n - 1), 0) AS BIGINT) AS n_extra_rows,
       sum(p.n - 1) / nullif(sum(p.n), 0) AS extra_share
FROM sides s LEFT JOIN per_id p ON p.side = s.side GROUP BY s.side"""
)

REVIEWER_SKEW_PROFILE_SQL = _with(
    """, per_customer AS (
  SELECT recs_c.customer_id, count(*) AS n_records, count(*) FILTER (WHERE f.helpful) AS n_helpful
  FROM feats f JOIN (SELECT file_name, line_no, f[2] AS customer_id FROM recs) recs_c USING (file_name, line_no)
  GROUP BY recs_c.customer_id
), top AS (
  SELECT * FROM per_customer ORDER BY n_records DESC, customer_id LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, customer_id) AS INTEGER) AS rank, customer_id,
       CAST(n_records AS BIGINT) AS n_records, CAST(n_helpful AS BIGINT) AS n_helpful,
       n_helpful / n_records AS helpful_share, n_records / (SELECT count(*) FROM feats) AS record_share
FROM top"""
)

DELIVERY_AUDIT_SQL = """
WITH content AS (
    SELECT file_name, count(*) AS n_lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes,
           md5(string_agg(line_no || ':' || line, chr(10) ORDER BY line_no, line)) AS digest
    FROM review_lines GROUP BY file_name
),
files AS (SELECT f.*, c.n_lines, c.n_bytes, c.digest FROM review_files f LEFT JOIN content c USING (file_name))
SELECT file_name, coalesce(n_lines, 0) AS n_lines, coalesce(n_bytes, 0) AS n_bytes,
       coalesce(n_bytes, 0) = size_bytes AS is_complete,
       CASE WHEN digest IS NOT NULL THEN
           nullif(first_value(file_name) OVER (PARTITION BY digest ORDER BY modified_at, file_name), file_name)
       END AS copy_of
FROM files
"""


ORACLES: dict[str, str] = {
    "delivery_audit": DELIVERY_AUDIT_SQL,
    "review_features": REVIEW_FEATURES_SQL,
    "int_or_default": INT_OR_DEFAULT_SQL,
    "flag_to_boolean": FLAG_TO_BOOLEAN_SQL,
    "star_bucket": STAR_BUCKET_SQL,
    "helpful_label": HELPFUL_LABEL_SQL,
    "length_bucket": LENGTH_BUCKET_SQL,
    "branch_filter": BRANCH_FILTER_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "compressed_training_counts": COMPRESSED_TRAINING_COUNTS_SQL,
    "drop_header": DROP_HEADER_SQL,
    "tsv_project": TSV_PROJECT_SQL,
    "malformed_line_quarantine": MALFORMED_LINE_QUARANTINE_SQL,
    "parse_outcome_profile": PARSE_OUTCOME_PROFILE_SQL,
    "domain_inference": DOMAIN_INFERENCE_SQL,
    "out_of_domain_values": OUT_OF_DOMAIN_VALUES_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "contingency_counts": CONTINGENCY_COUNTS_SQL,
    "entropy": ENTROPY_SQL,
    "conditional_entropy": CONDITIONAL_ENTROPY_SQL,
    "information_gain": INFORMATION_GAIN_SQL,
    "majority_class": MAJORITY_CLASS_SQL,
    "best_split": BEST_SPLIT_SQL,
    "gain_by_marketplace": GAIN_BY_MARKETPLACE_SQL,
    "gain_by_category": GAIN_BY_CATEGORY_SQL,
    "gain_by_review_year": GAIN_BY_REVIEW_YEAR_SQL,
    "label_rate_by_arrival_month": LABEL_RATE_BY_ARRIVAL_MONTH_SQL,
    "document_quality_gains": DOCUMENT_QUALITY_GAINS_SQL,
    "duplicate_review_profile": DUPLICATE_REVIEW_PROFILE_SQL,
    "reviewer_skew_profile": REVIEWER_SKEW_PROFILE_SQL,
}

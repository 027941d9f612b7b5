"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant computes one job's result directly from the tables, registered
as views under their own names, without Spark. Tests run both and compare.
The seeded draws use the same md5-based hash as ``sylva.functions.draws``, so
splits and baselines agree row for row. Stored trees are walked with a
recursive CTE.
"""

from __future__ import annotations

from sylva.functions.draws import uniform_sql
from sylva.schema import MEASUREMENT_RANGES, MEASUREMENTS, SOIL_FLAGS, SURVEY_COLUMNS, WILDERNESS_FLAGS

_TAB = "' ' || chr(9)"


def _first_one(flags: list[str]) -> str:
    return "CASE " + " ".join(f"WHEN {f} = 1 THEN {i}" for i, f in enumerate(flags)) + " END"


def _one_hot(flags: list[str]) -> str:
    ones = " + ".join(f"({f} = 1)::INT" for f in flags)
    zeros = " + ".join(f"({f} = 0)::INT" for f in flags)
    return f"(({ones}) = 1 AND ({zeros}) = {len(flags) - 1})"


_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in MEASUREMENTS)
_ANY_OUT = " OR ".join(f"coalesce(NOT ({c} BETWEEN {lo} AND {hi}), false)" for c, (lo, hi) in MEASUREMENT_RANGES.items())
_VALID = " AND ".join(f"{c} IS NOT NULL AND {c} BETWEEN {lo} AND {hi}" for c, (lo, hi) in MEASUREMENT_RANGES.items())
_MEAS = ", ".join(MEASUREMENTS)

# The clean samples: one current, identical, valid row per sample_id.
CLEAN_SAMPLES_CTE = f"""
_distinct AS (SELECT DISTINCT * FROM cover_samples),
_latest AS (SELECT *, max(surveyed_at) OVER (PARTITION BY sample_id) AS _ts FROM _distinct),
_single AS (SELECT *, count(*) OVER (PARTITION BY sample_id) AS _n FROM _latest WHERE surveyed_at = _ts),
clean AS (
  SELECT sample_id, site_code, surveyed_at, {_MEAS},
         {_first_one(WILDERNESS_FLAGS)} AS wilderness, {_first_one(SOIL_FLAGS)} AS soil,
         CAST(Cover_Type AS DOUBLE) AS Cover_Type
  FROM _single
  WHERE _n = 1 AND {_VALID} AND {_one_hot(WILDERNESS_FLAGS)} AND {_one_hot(SOIL_FLAGS)}
    AND Cover_Type BETWEEN 1 AND 7
)"""

CLEAN_SAMPLES = f"WITH {CLEAN_SAMPLES_CTE} SELECT * FROM clean"

SAMPLE_SHAPE = "SELECT count(*)::BIGINT AS n_rows, CAST(58 AS INTEGER) AS n_columns FROM cover_samples"

COLUMN_SUMMARY = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS stddev, "
    f"min({c})::INT AS min_value, max({c})::INT AS max_value FROM cover_samples"
    for c in MEASUREMENTS + WILDERNESS_FLAGS + SOIL_FLAGS + ["Cover_Type"]
)

_SAMPLE_RULES = [
    ("null_measurement", f"({_ANY_NULL})"),
    ("out_of_range", f"({_ANY_OUT})"),
    ("wilderness_not_one_hot", f"NOT {_one_hot(WILDERNESS_FLAGS)}"),
    ("soil_not_one_hot", f"NOT {_one_hot(SOIL_FLAGS)}"),
    ("label_null", "Cover_Type IS NULL"),
    ("label_out_of_set", "Cover_Type IS NOT NULL AND Cover_Type NOT BETWEEN 1 AND 7"),
]
SAMPLE_VALIDATION_REPORT = (
    "WITH g AS (SELECT *, count(*) AS _copies FROM cover_samples GROUP BY ALL), "
    "f AS (SELECT *, count(*) OVER (PARTITION BY sample_id) AS _nd FROM g) "
    + " UNION ALL ".join(
        f"SELECT '{r}' AS rule, coalesce(sum(CASE WHEN {cond} THEN _copies ELSE 0 END), 0)::BIGINT AS n_rows FROM f" for r, cond in _SAMPLE_RULES
    )
    + " UNION ALL SELECT 'repeated_row', coalesce(sum(_copies - 1), 0)::BIGINT FROM f"
    + " UNION ALL SELECT 'conflicting_sample_id', coalesce(sum(CASE WHEN _nd > 1 THEN _copies ELSE 0 END), 0)::BIGINT FROM f"
)

CLASS_LABELS = f"WITH {CLEAN_SAMPLES_CTE} SELECT DISTINCT Cover_Type AS label FROM clean"

CLASS_PRIORS = (
    f"WITH {CLEAN_SAMPLES_CTE} SELECT Cover_Type AS label, count(*)::BIGINT AS n, "
    "count(*) / sum(count(*)) OVER () AS fraction FROM clean GROUP BY Cover_Type"
)

SAMPLE_PREVIEW = f"WITH {CLEAN_SAMPLES_CTE} SELECT * FROM clean ORDER BY sample_id LIMIT 20"

ONEHOT_DECODE = (
    f"SELECT sample_id, surveyed_at, ({_first_one(WILDERNESS_FLAGS)})::INT AS wilderness, "
    f"({_first_one(SOIL_FLAGS)})::INT AS soil FROM cover_samples"
)

ONEHOT_PACK = (
    f"SELECT sample_id, surveyed_at, {_MEAS}, [{', '.join(WILDERNESS_FLAGS)}] AS wilderness_flags, "
    f"[{', '.join(SOIL_FLAGS)}] AS soil_flags, CAST(Cover_Type AS DOUBLE) AS Cover_Type FROM cover_samples"
)

_VECTOR = ", ".join(
    [f"CAST({c} AS DOUBLE)" for c in MEASUREMENTS]
    + [f"CAST(wilderness = {i} AS DOUBLE)" for i in range(len(WILDERNESS_FLAGS))]
    + [f"CAST(soil = {i} AS DOUBLE)" for i in range(len(SOIL_FLAGS))]
)
FEATURE_VECTORS = f"WITH {CLEAN_SAMPLES_CTE} SELECT sample_id, [{_VECTOR}] AS features, Cover_Type AS label FROM clean"

_COLLAPSED = MEASUREMENTS + ["wilderness", "soil"]
CATEGORICAL_COLUMNS = f"WITH {CLEAN_SAMPLES_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(DISTINCT {c})::BIGINT AS n_distinct, count(DISTINCT {c}) <= 40 AS is_categorical FROM clean"
    for c in _COLLAPSED
)

CATEGORY_INDEX_MAPS = (
    f"WITH {CLEAN_SAMPLES_CTE}, v AS ("
    + " UNION ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM clean" for c in _COLLAPSED)
    + "), s AS (SELECT *, count(*) OVER (PARTITION BY feature) AS _n FROM v) "
    "SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY CASE WHEN value = 0 THEN 0 ELSE 1 END, value) - 1)::INT AS code "
    "FROM s WHERE _n <= 40"
)

RANDOM_HOLDOUT_SPLIT = (
    f"WITH {CLEAN_SAMPLES_CTE} SELECT sample_id, CASE WHEN {uniform_sql(42, 'random_holdout', 'sample_id')} < 0.1 "
    "THEN 'test' ELSE 'train' END AS split FROM clean"
)

STRATIFIED_HOLDOUT_SPLIT = (
    f"WITH {CLEAN_SAMPLES_CTE}, r AS (SELECT sample_id, Cover_Type, "
    f"row_number() OVER (PARTITION BY Cover_Type ORDER BY {uniform_sql(42, 'holdout', 'sample_id')}, sample_id) AS rn, "
    "count(*) OVER (PARTITION BY Cover_Type) AS n FROM clean) "
    "SELECT sample_id, Cover_Type AS label, CASE WHEN rn <= (9 * n) // 10 THEN 'train' ELSE 'test' END AS split FROM r"
)

THREE_WAY_SPLIT = (
    f"WITH {CLEAN_SAMPLES_CTE}, r AS (SELECT sample_id, Cover_Type, "
    f"row_number() OVER (PARTITION BY Cover_Type ORDER BY {uniform_sql(42, 'three_way', 'sample_id')}, sample_id) AS rn, "
    "count(*) OVER (PARTITION BY Cover_Type) AS n FROM clean) "
    "SELECT sample_id, Cover_Type AS label, CASE WHEN rn <= (8 * n) // 10 THEN 'train' "
    "WHEN rn <= (96 * n) // 100 THEN 'dev' ELSE 'test' END AS split FROM r"
)

KFOLD_ASSIGNMENT = (
    f"WITH {CLEAN_SAMPLES_CTE}, r AS (SELECT sample_id, "
    f"row_number() OVER (ORDER BY {uniform_sql(42, 'kfold', 'sample_id')}, sample_id) AS rn, count(*) OVER () AS n FROM clean) "
    "SELECT sample_id, (CAST((n * 1) // 3 < rn AS INT) + CAST((n * 2) // 3 < rn AS INT))::INT AS fold FROM r"
)

UNSEEN_CATEGORY_ROWS = (
    f"WITH {CLEAN_SAMPLES_CTE}, seen AS (SELECT DISTINCT 'wilderness' AS feature, wilderness AS code FROM clean "
    "UNION SELECT DISTINCT 'soil', soil FROM clean), "
    f"f AS (SELECT feed_id, received_at, 'wilderness' AS feature, ({_first_one(WILDERNESS_FLAGS)})::INT AS code FROM parcel_feed "
    f"UNION ALL SELECT feed_id, received_at, 'soil', ({_first_one(SOIL_FLAGS)})::INT FROM parcel_feed) "
    "SELECT feed_id, received_at, feature, code FROM f WHERE code IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.feature = f.feature AND s.code = f.code)"
)

_FEED_RULES = [
    ("null_measurement", f"({_ANY_NULL})"),
    ("out_of_range", f"({_ANY_OUT})"),
    ("wilderness_not_one_hot", f"NOT {_one_hot(WILDERNESS_FLAGS)}"),
    ("soil_not_one_hot", f"NOT {_one_hot(SOIL_FLAGS)}"),
    ("resent", "received_at > _first"),
    ("late", "observed_at < received_at - INTERVAL 24 HOUR"),
]
FEED_VALIDATION_REPORT = "WITH f AS (SELECT *, min(received_at) OVER (PARTITION BY feed_id) AS _first FROM parcel_feed) " + " UNION ALL ".join(
    f"SELECT '{r}' AS rule, coalesce(sum(CASE WHEN {cond} THEN 1 ELSE 0 END), 0)::BIGINT AS n_rows FROM f" for r, cond in _FEED_RULES
)

# ---------------------------------------------------------------- raw CSV lines

_NAMES_LOWER = "[" + ", ".join(f"'{c.lower()}'" for c in SURVEY_COLUMNS) + "]"
_LINES_CTE = f"""
_x AS (SELECT line_id, source_file, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM survey_lines),
_y AS (SELECT *, string_split(t, ',') AS toks FROM _x),
_k AS (
  SELECT *, len(toks) AS n_fields,
    CASE
      WHEN regexp_matches(t, '^[ \\t]*$') THEN 'skip'
      WHEN len(toks) = 55 AND list_transform(toks, lambda x: lower(trim(x, {_TAB}))) = {_NAMES_LOWER} THEN 'skip'
      WHEN len(toks) = 55 AND regexp_matches(t, '^([ \\t]*-?[0-9]+[ \\t]*,){{54}}[ \\t]*-?[0-9]+[ \\t]*$')
           AND list_bool_and(list_transform(toks, lambda x: TRY_CAST(trim(x, {_TAB}) AS INTEGER) IS NOT NULL)) THEN 'good'
      ELSE 'reject'
    END AS kind
  FROM _y
)"""

SURVEY_LINE_REJECTS = (
    f"WITH {_LINES_CTE} SELECT line_id, source_file, line_no, "
    "CASE WHEN n_fields <> 55 THEN 'field_count' ELSE 'bad_token' END AS reason, n_fields::INT AS n_fields, "
    f"CASE WHEN n_fields <> 55 THEN NULL ELSE list_position(list_transform(toks, lambda x: NOT (regexp_matches(trim(x, {_TAB}), '^-?[0-9]+$') "
    f"AND TRY_CAST(trim(x, {_TAB}) AS INTEGER) IS NOT NULL)), true) END::INT AS first_bad_position "
    "FROM _k WHERE kind = 'reject'"
)

INGEST_FILE_SUMMARY = (
    f"WITH {_LINES_CTE}, g AS (SELECT source_file, line_id <> min(line_id) OVER (PARTITION BY source_file, line_no, line) AS rep "
    "FROM _k WHERE kind = 'good') "
    "SELECT a.source_file, count(*)::BIGINT AS n_lines, sum((kind = 'skip')::INT)::BIGINT AS n_skipped, "
    "sum((kind = 'good')::INT)::BIGINT AS n_good, sum((kind = 'reject')::INT)::BIGINT AS n_rejected, "
    "coalesce(any_value(r.n_repeated), 0)::BIGINT AS n_repeated, max(line_no)::INT AS max_line_no "
    "FROM _k a LEFT JOIN (SELECT source_file, sum(rep::INT) AS n_repeated FROM g GROUP BY source_file) r USING (source_file) "
    "GROUP BY a.source_file"
)

_TYPED = ", ".join(
    (f"CAST(CAST(trim(toks[{i + 1}], {_TAB}) AS INTEGER) AS DOUBLE) AS {c}" if c == "Cover_Type" else f"CAST(trim(toks[{i + 1}], {_TAB}) AS INTEGER) AS {c}")
    for i, c in enumerate(SURVEY_COLUMNS)
)
SURVEY_CSV_INGEST = (
    f"WITH {_LINES_CTE}, kept AS (SELECT min(line_id) AS line_id, source_file, line_no, line FROM _k WHERE kind = 'good' GROUP BY source_file, line_no, line) "
    f"SELECT line_id, source_file, line_no, {_TYPED} FROM (SELECT *, string_split(regexp_replace(line, '\\r$', ''), ',') AS toks FROM kept)"
)

_NAMES_TABLE = " UNION ALL ".join(f"SELECT {i + 1} AS position, '{c}' AS column_name" for i, c in enumerate(SURVEY_COLUMNS))
SURVEY_TYPE_INFERENCE = (
    f"WITH {_LINES_CTE}, tok AS (SELECT generate_subscripts(toks, 1) AS position, trim(unnest(toks), {_TAB}) AS t "
    "FROM _k WHERE n_fields = 55 AND kind <> 'skip'), "
    "lv AS (SELECT position, max(CASE "
    "WHEN regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(t AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN 0 "
    "WHEN regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL THEN 1 "
    "WHEN regexp_matches(t, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 2 ELSE 3 END) AS lvl "
    "FROM tok WHERE t <> '' GROUP BY position), "
    f"names AS ({_NAMES_TABLE}) "
    "SELECT n.position::INT AS position, n.column_name, coalesce(['int', 'bigint', 'double', 'string'][lv.lvl + 1], 'string') AS inferred_type "
    "FROM names n LEFT JOIN lv ON lv.position = n.position"
)

# ---------------------------------------------------------------- run history and registry

SEARCH_REPORT = """
WITH t AS (SELECT DISTINCT ON (run_id, trial_id) * FROM tuning_trials),
o AS (SELECT *, status = 'ok' AND score IS NOT NULL AS ok FROM t),
b AS (SELECT run_id, trial_id, score, params, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, trial_id) AS rk FROM o WHERE ok)
SELECT a.run_id, min(metric) AS metric, count(*)::BIGINT AS n_trials, sum(CASE WHEN ok THEN 0 ELSE 1 END)::BIGINT AS n_failed,
       any_value(b.trial_id) AS best_trial_id, any_value(b.score) AS best_score, any_value(b.params) AS best_params
FROM o a LEFT JOIN (SELECT * FROM b WHERE rk = 1) b USING (run_id)
GROUP BY a.run_id
"""

SEARCH_PROGRESS = """
WITH t AS (SELECT DISTINCT ON (run_id, trial_id) * FROM tuning_trials),
o AS (SELECT run_id, trial_id, CASE WHEN status = 'ok' AND score IS NOT NULL THEN score END AS score FROM t)
SELECT run_id, trial_id, score, max(score) OVER (PARTITION BY run_id ORDER BY trial_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM o
"""

RUN_PARAM_TABLE = """
SELECT run_id, run_name,
  TRY_CAST(TRY_CAST(coalesce(params['maxDepth'], params['max_depth']) AS DOUBLE) AS INTEGER) AS max_depth,
  lower(coalesce(params['impurity'], params['criterion'])) AS impurity,
  TRY_CAST(coalesce(params['minInfoGain'], params['min_impurity_decrease']) AS DOUBLE) AS min_gain,
  CASE WHEN params['minInfoGain'] IS NOT NULL THEN false WHEN params['min_impurity_decrease'] IS NOT NULL THEN true END AS gain_weighted,
  TRY_CAST(TRY_CAST(params['maxBins'] AS DOUBLE) AS INTEGER) AS max_bins,
  params['splitter'] AS splitter,
  metrics['f1_score'] AS f1_dev, metrics['f1_score_in_evaluation'] AS f1_test,
  len(feature_names)::INT AS n_features
FROM tuning_runs WHERE model_uri IS NOT NULL
"""

FIND_RUN = """
SELECT run_id, status, started_at, model_uri FROM tuning_runs
WHERE experiment = 'cover-type-hpo' AND run_name = 'best_ABCMeta'
ORDER BY started_at DESC, run_id DESC LIMIT 1
"""

_STAGE = (
    "CASE lower(trim(stage)) WHEN 'none' THEN 'None' WHEN 'staging' THEN 'Staging' "
    "WHEN 'production' THEN 'Production' WHEN 'archived' THEN 'Archived' END"
)
CURRENT_STAGES_CTE = f"""
_c AS (SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY change_id DESC) AS _rk,
              count(*) OVER (PARTITION BY model_name, version) AS _n FROM stage_changes),
cur AS (SELECT model_name, version, run_id, {_STAGE} AS stage, changed_at AS stage_since, _n::BIGINT AS n_changes, change_id
        FROM _c WHERE _rk = 1)"""

CURRENT_MODEL_STAGES = f"WITH {CURRENT_STAGES_CTE} SELECT model_name, version, run_id, stage, stage_since, n_changes FROM cur"

PRODUCTION_MODEL_LOOKUP = f"""
WITH {CURRENT_STAGES_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY change_id DESC) AS rk,
             count(*) OVER (PARTITION BY model_name) AS n FROM cur WHERE stage = 'Production'),
u AS (SELECT DISTINCT ON (run_id) run_id, model_uri FROM tuning_runs)
SELECT p.model_name, p.version, p.run_id, u.model_uri, p.stage_since AS promoted_at, p.n::BIGINT AS n_in_production
FROM p LEFT JOIN u USING (run_id) WHERE rk = 1
"""

PROMOTE_MODEL_VERSION = f"""
WITH {CURRENT_STAGES_CTE},
req AS (SELECT model_name, max(version) AS promote FROM stage_changes GROUP BY model_name),
x AS (SELECT cur.model_name, cur.version, cur.stage AS old_stage,
             CASE WHEN cur.version = req.promote THEN 'Production' WHEN cur.stage = 'Production' THEN 'Archived' ELSE cur.stage END AS new_stage
      FROM cur JOIN req USING (model_name))
SELECT model_name, version, old_stage, new_stage, new_stage IS DISTINCT FROM old_stage AS changed FROM x
"""

# ---------------------------------------------------------------- the stored tree


def _value_case(name_sql: str) -> str:
    """Value of the feature named by ``name_sql`` on a clean-sample row, as DOUBLE."""
    branches = [f"WHEN '{c}' THEN CAST(c.{c} AS DOUBLE)" for c in MEASUREMENTS]
    branches += [f"WHEN '{f}' THEN CAST(c.wilderness = {i} AS DOUBLE)" for i, f in enumerate(WILDERNESS_FLAGS)]
    branches += [f"WHEN '{f}' THEN CAST(c.soil = {i} AS DOUBLE)" for i, f in enumerate(SOIL_FLAGS)]
    branches += ["WHEN 'wilderness' THEN CAST(c.wilderness AS DOUBLE)", "WHEN 'soil' THEN CAST(c.soil AS DOUBLE)"]
    return f"CASE {name_sql} " + " ".join(branches) + " END"


STORED_TREE_CTE = """
_m AS (SELECT model_uri, feature_names FROM tuning_runs WHERE model_uri IS NOT NULL ORDER BY started_at DESC, run_id DESC LIMIT 1),
nodes AS (SELECT DISTINCT ON (nd.id) nd.*, _m.feature_names[nd.split.featureIndex + 1] AS fname
          FROM model_nodes nd JOIN _m USING (model_uri)),
leaves AS (SELECT id, (row_number() OVER (ORDER BY id) - 1) AS leaf_index FROM nodes WHERE leftChild = -1)"""

_WALK = f"""
walk(sample_id, node, depth) AS (
  SELECT sample_id, 0, 0 FROM clean
  UNION ALL
  SELECT w.sample_id,
         CASE WHEN CASE WHEN n.split.numCategories >= 0 THEN list_contains(n.split.leftCategoriesOrThreshold, v.val)
                        ELSE v.val <= n.split.leftCategoriesOrThreshold[1] END
              THEN n.leftChild ELSE n.rightChild END,
         w.depth + 1
  FROM walk w JOIN nodes n ON n.id = w.node JOIN clean c ON c.sample_id = w.sample_id,
       LATERAL (SELECT {_value_case('n.fname')} AS val) v
  WHERE n.leftChild <> -1 AND v.val IS NOT NULL
),
reached AS (SELECT DISTINCT ON (sample_id) sample_id, node FROM walk ORDER BY sample_id, depth DESC),
scored AS (
  SELECT r.sample_id, CASE WHEN n.leftChild = -1 THEN n.id END AS leaf,
         CASE WHEN n.leftChild = -1 THEN n.impurityStats END AS raw_prediction,
         CASE WHEN n.leftChild = -1 THEN list_transform(n.impurityStats, lambda s: s / n.rawCount) END AS probability,
         CASE WHEN n.leftChild = -1 THEN n.prediction END AS prediction
  FROM reached r JOIN nodes n ON n.id = r.node
)"""

_SCORED_CTE = f"WITH RECURSIVE {CLEAN_SAMPLES_CTE}, {STORED_TREE_CTE}, {_WALK}"

TREE_PREDICT_BATCH = f"{_SCORED_CTE} SELECT sample_id, raw_prediction, probability, prediction FROM scored"

LEAF_ASSIGNMENT = (
    f"{_SCORED_CTE} SELECT s.sample_id, s.leaf::INT AS node_id, CAST(l.leaf_index AS DOUBLE) AS leaf_index "
    "FROM scored s LEFT JOIN leaves l ON l.id = s.leaf"
)

DECISION_PATH = f"{_SCORED_CTE} SELECT sample_id, depth::INT AS depth, node::INT AS node_id FROM walk"

_PAIRS = "pairs AS (SELECT c.Cover_Type AS label, s.prediction FROM scored s JOIN clean c USING (sample_id) WHERE s.prediction IS NOT NULL)"
_GRID = "grid AS (SELECT a.x AS label, b.x AS prediction FROM (SELECT unnest([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]) AS x) a, (SELECT unnest([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]) AS x) b)"
_CONF = (
    "conf AS (SELECT g.label, g.prediction, coalesce(k.n, 0)::BIGINT AS n_rows FROM grid g "
    "LEFT JOIN (SELECT label, prediction, count(*) AS n FROM pairs GROUP BY ALL) k USING (label, prediction))"
)
_PER_CLASS = """per_class AS (
  SELECT c.x AS label,
         (SELECT coalesce(sum(n_rows), 0) FROM conf WHERE conf.label = c.x)::BIGINT AS n_true,
         (SELECT coalesce(sum(n_rows), 0) FROM conf WHERE conf.prediction = c.x)::BIGINT AS n_predicted,
         (SELECT coalesce(sum(n_rows), 0) FROM conf WHERE conf.label = c.x AND conf.prediction = c.x)::BIGINT AS true_positives
  FROM (SELECT unnest([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]) AS x) c),
metrics AS (SELECT *, CASE WHEN n_predicted = 0 THEN 0.0 ELSE true_positives / n_predicted END AS precision,
                     CASE WHEN n_true = 0 THEN 0.0 ELSE true_positives / n_true END AS recall,
                     CASE WHEN n_true + n_predicted = 0 THEN 0.0 ELSE 2.0 * true_positives / (n_true + n_predicted) END AS f1
            FROM per_class)"""
_METRICS_CTE = f"{_SCORED_CTE}, {_PAIRS}, {_GRID}, {_CONF}, {_PER_CLASS}"

CONFUSION_COUNTS = f"{_METRICS_CTE} SELECT label, prediction, n_rows FROM conf"
CONFUSION_PIVOT = (
    f"{_METRICS_CTE} SELECT label, "
    + ", ".join(f"sum(CASE WHEN prediction = {k}.0 THEN n_rows ELSE 0 END)::BIGINT AS \"{k}\"" for k in range(1, 8))
    + " FROM conf GROUP BY label ORDER BY label"
)
CLASS_PRECISION_RECALL = f"{_METRICS_CTE} SELECT label, n_true, n_predicted, true_positives, precision, recall, f1 FROM metrics"
MACRO_PRECISION_RECALL = f"{_METRICS_CTE} SELECT sum(precision) / 7 AS avg_precision, sum(recall) / 7 AS avg_recall FROM metrics"
F1_WEIGHTED = (
    f"{_METRICS_CTE} SELECT (SELECT count(*) FROM pairs)::BIGINT AS n_rows, "
    "CASE WHEN sum(n_true) > 0 THEN sum(n_true * f1) / sum(n_true) END AS f1_weighted FROM metrics"
)
F1_MACRO = f"{_METRICS_CTE} SELECT (SELECT count(*) FROM pairs)::BIGINT AS n_rows, sum(f1) / 7 AS f1_macro FROM metrics"
TPR_BY_LABEL = f"{_METRICS_CTE} SELECT label, n_true, true_positives, recall AS tpr FROM metrics WHERE label = 1.0"
ACCURACY_HAMMING = (
    f"{_METRICS_CTE} SELECT count(*)::BIGINT AS n_rows, sum((label = prediction)::INT)::BIGINT AS n_correct, "
    "CASE WHEN count(*) > 0 THEN sum((label = prediction)::INT) / count(*) END AS accuracy, "
    "CASE WHEN count(*) > 0 THEN 1 - sum((label = prediction)::INT) / count(*) END AS hamming_loss FROM pairs"
)
LOG_LOSS = (
    f"{_SCORED_CTE} SELECT count(*)::BIGINT AS n_rows, avg(-ln(greatest(coalesce(s.probability[CAST(c.Cover_Type AS INT) + 1], 0), 1e-15))) AS log_loss "
    "FROM scored s JOIN clean c USING (sample_id) WHERE s.prediction IS NOT NULL"
)

ALL = {
    "training_set_build": CLEAN_SAMPLES,
    "sample_shape": SAMPLE_SHAPE,
    "column_summary": COLUMN_SUMMARY,
    "sample_validation_report": SAMPLE_VALIDATION_REPORT,
    "class_labels": CLASS_LABELS,
    "class_priors": CLASS_PRIORS,
    "sample_preview": SAMPLE_PREVIEW,
    "onehot_decode": ONEHOT_DECODE,
    "onehot_pack": ONEHOT_PACK,
    "feature_vectors": FEATURE_VECTORS,
    "categorical_columns": CATEGORICAL_COLUMNS,
    "category_index_maps": CATEGORY_INDEX_MAPS,
    "random_holdout_split": RANDOM_HOLDOUT_SPLIT,
    "stratified_holdout_split": STRATIFIED_HOLDOUT_SPLIT,
    "three_way_split": THREE_WAY_SPLIT,
    "kfold_assignment": KFOLD_ASSIGNMENT,
    "unseen_category_rows": UNSEEN_CATEGORY_ROWS,
    "feed_validation_report": FEED_VALIDATION_REPORT,
    "survey_line_rejects": SURVEY_LINE_REJECTS,
    "ingest_file_summary": INGEST_FILE_SUMMARY,
    "survey_csv_ingest": SURVEY_CSV_INGEST,
    "survey_type_inference": SURVEY_TYPE_INFERENCE,
    "search_report": SEARCH_REPORT,
    "search_progress": SEARCH_PROGRESS,
    "run_param_table": RUN_PARAM_TABLE,
    "find_run": FIND_RUN,
    "current_model_stages": CURRENT_MODEL_STAGES,
    "production_model_lookup": PRODUCTION_MODEL_LOOKUP,
    "promote_model_version": PROMOTE_MODEL_VERSION,
    "tree_predict_batch": TREE_PREDICT_BATCH,
    "leaf_assignment": LEAF_ASSIGNMENT,
    "decision_path": DECISION_PATH,
    "confusion_counts": CONFUSION_COUNTS,
    "confusion_pivot": CONFUSION_PIVOT,
    "class_precision_recall": CLASS_PRECISION_RECALL,
    "macro_precision_recall": MACRO_PRECISION_RECALL,
    "f1_weighted": F1_WEIGHTED,
    "f1_macro": F1_MACRO,
    "tpr_by_label": TPR_BY_LABEL,
    "accuracy_hamming": ACCURACY_HAMMING,
    "log_loss": LOG_LOSS,
}

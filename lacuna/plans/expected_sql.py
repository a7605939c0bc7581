"""Reference SQL for the jobs with an exact definition, used by the tests as a second implementation.

Each constant is a DuckDB query over the service's tables registered as views
under their own names (``indicator_data``, ``indicator_meta``, ...), with the
jobs' default parameters written in. ``PANEL_CTE`` spells out the panel
ingest rules once: drop uncoded rows, collapse exact repeats, drop keys whose
repeats disagree, one row per year with NaN as NULL.
"""

from lacuna.plans import defaults

_YEARS = ", ".join(f"y{y}" for y in range(2000, 2024))

PANEL_CTE = f"""
raw AS (
  SELECT * FROM indicator_data WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL),
clean_keys AS (
  SELECT country_code, indicator_code FROM (SELECT DISTINCT * FROM raw) d
  GROUP BY country_code, indicator_code HAVING count(*) = 1),
clean AS (
  SELECT DISTINCT r.* FROM raw r JOIN clean_keys k USING (country_code, indicator_code)),
melted AS (
  SELECT country_code AS entity, indicator_code AS indicator,
         unnest(range(2000, 2024)) AS period, unnest([{_YEARS}]) AS v
  FROM clean),
panel AS (
  SELECT entity, indicator, CAST(period AS INTEGER) AS period,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS value
  FROM melted)
"""

CATALOG_CTE = """
catalog AS (
  SELECT row_no, indicator_code AS indicator, indicator AS name, dimension, dataset, category
  FROM indicator_meta
  WHERE indicator IS NOT NULL AND indicator_code IN (SELECT indicator FROM panel)),
datasets AS (
  SELECT dataset_code AS dataset, dataset_name FROM dataset_meta
  WHERE dataset_name IS NOT NULL AND dataset_code IN (SELECT dataset FROM catalog)),
first_names AS (
  SELECT indicator, arg_min(name, row_no) AS name, arg_min(dimension, row_no) AS dimension
  FROM catalog GROUP BY indicator)
"""

COHORT_CTE = """
members AS (SELECT DISTINCT country_code AS entity FROM cohort)
"""

MISSINGNESS_CTE = """
n_entities AS (SELECT count(DISTINCT entity) AS n FROM panel),
missingness AS (
  SELECT period, indicator, n - count(value) AS missing, (n - count(value)) * 100.0 / n AS percent
  FROM panel, n_entities GROUP BY period, indicator, n),
eligible AS (
  SELECT period, indicator, 'target' AS role, percent FROM missingness WHERE percent > 0 AND percent < 80
  UNION ALL
  SELECT period, indicator, 'predictor' AS role, percent FROM missingness WHERE percent < 30)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


PANEL_INGEST_SQL = _with(PANEL_CTE) + "SELECT entity, indicator, period, value FROM panel"

CATALOG_INGEST_SQL = _with(PANEL_CTE, CATALOG_CTE) + "SELECT * FROM catalog"

COHORT_PANEL_SQL = _with(PANEL_CTE, COHORT_CTE) + (
    "SELECT * FROM panel WHERE entity IN (SELECT entity FROM members)"
)

CATEGORY_PANEL_SQL = _with(PANEL_CTE, CATALOG_CTE) + (
    "SELECT * FROM panel WHERE indicator IN (SELECT indicator FROM catalog "
    f"WHERE dataset = '{defaults.DATASET}' AND category = '{defaults.CATEGORY}')"
)

OBSERVED_CELLS_SQL = _with(PANEL_CTE) + "SELECT * FROM panel WHERE value IS NOT NULL"

PERIOD_MATRIX_SQL = _with(PANEL_CTE) + f"""
, codes AS (SELECT list(DISTINCT indicator ORDER BY indicator) AS indicators FROM panel),
cells AS (SELECT entity, map_from_entries(list(struct_pack(k := indicator, v := value))) AS m
          FROM panel WHERE period = {defaults.PERIOD} AND value IS NOT NULL GROUP BY entity),
ents AS (SELECT DISTINCT entity FROM panel)
SELECT e.entity, codes.indicators,
       list_transform(codes.indicators, lambda x: CASE WHEN c.m IS NULL THEN NULL ELSE c.m[x] END) AS values
FROM ents e CROSS JOIN codes LEFT JOIN cells c ON e.entity = c.entity
"""

SERIES_GRID_CTE = """
series_grid AS (
  SELECT * FROM panel WHERE (entity, indicator) IN (
    SELECT DISTINCT entity, indicator FROM panel WHERE value IS NOT NULL))
"""

SERIES_GRID_SQL = _with(PANEL_CTE, SERIES_GRID_CTE) + "SELECT * FROM series_grid"

INDICATOR_MISSINGNESS_SQL = _with(PANEL_CTE, MISSINGNESS_CTE) + (
    "SELECT period, indicator, CAST(missing AS BIGINT) AS missing, percent FROM missingness"
)

INDICATOR_MISSINGNESS_RANK_SQL = _with(PANEL_CTE, MISSINGNESS_CTE) + """
SELECT period, indicator, percent,
       CAST(row_number() OVER (PARTITION BY period ORDER BY percent, indicator) AS INTEGER) AS rank
FROM missingness
"""

SERIES_MISSINGNESS_CTE = """
series_missingness AS (
  SELECT entity, indicator, entity || '-' || indicator AS label,
         CAST(24 - count(value) AS BIGINT) AS missing, CAST(count(value) AS BIGINT) AS observed,
         CASE WHEN count(value) > 0 THEN (24 - count(value)) * 100.0 / count(value) END AS ratio,
         (24 - count(value)) * 100.0 / 24 AS percent
  FROM panel GROUP BY entity, indicator)
"""

SERIES_MISSINGNESS_SQL = _with(PANEL_CTE, SERIES_MISSINGNESS_CTE) + "SELECT * FROM series_missingness"

SERIES_MISSINGNESS_RANK_SQL = _with(PANEL_CTE, SERIES_MISSINGNESS_CTE) + """
SELECT entity, indicator, label, ratio,
       CAST(row_number() OVER (ORDER BY ratio ASC NULLS LAST, label, entity, indicator) AS BIGINT) AS rank
FROM series_missingness
"""

ELIGIBLE_INDICATORS_SQL = _with(PANEL_CTE, MISSINGNESS_CTE) + "SELECT * FROM eligible"

ELIGIBLE_IN_COHORT_SQL = _with(PANEL_CTE, COHORT_CTE) + """
, cp AS (SELECT * FROM panel WHERE entity IN (SELECT entity FROM members)),
m AS (SELECT count(DISTINCT entity) AS m FROM cp),
keys AS (SELECT DISTINCT period, indicator FROM panel),
obs AS (SELECT period, indicator, count(value) AS o FROM cp GROUP BY period, indicator),
pct AS (SELECT k.period, k.indicator, (m.m - coalesce(o.o, 0)) * 100.0 / m.m AS percent
        FROM keys k CROSS JOIN m LEFT JOIN obs o USING (period, indicator))
SELECT period, indicator, 'target' AS role, percent FROM pct WHERE percent > 0 AND percent < 80
UNION ALL
SELECT period, indicator, 'predictor' AS role, percent FROM pct WHERE percent < 30
"""

SAMPLE_SIZE_THRESHOLDS_SQL = _with(PANEL_CTE) + """
SELECT CAST(n AS BIGINT) AS entities, CAST((n * 20 + 99) // 100 AS BIGINT) AS target_min,
       CAST((n * 70 + 99) // 100 AS BIGINT) AS predictor_min
FROM (SELECT count(DISTINCT entity) AS n FROM panel)
"""

ENTITIES_FOR_INDICATOR_SQL = _with(PANEL_CTE, COHORT_CTE) + """
SELECT indicator, entity, CAST(count(value) AS BIGINT) AS observed
FROM panel WHERE entity IN (SELECT entity FROM members) GROUP BY indicator, entity
"""

SPARSE_INDICATOR_DROP_SQL = _with(PANEL_CTE, SERIES_MISSINGNESS_CTE) + """
SELECT * FROM panel WHERE indicator NOT IN (
  SELECT indicator FROM series_missingness GROUP BY indicator
  HAVING bool_and(coalesce(ratio >= 90, true)))
"""

DATASET_OPTIONS_SQL = _with(PANEL_CTE, CATALOG_CTE, MISSINGNESS_CTE) + """
SELECT DISTINCT e.period, c.dataset, d.dataset_name
FROM eligible e JOIN catalog c ON e.indicator = c.indicator JOIN datasets d ON c.dataset = d.dataset
WHERE e.role = 'target'
"""

TARGET_OPTIONS_SQL = _with(PANEL_CTE, CATALOG_CTE, MISSINGNESS_CTE) + """
SELECT e.period, e.indicator, f.name
FROM eligible e JOIN first_names f ON e.indicator = f.indicator
WHERE e.role = 'target'
"""

DIMENSION_OPTIONS_SQL = _with(PANEL_CTE, CATALOG_CTE, MISSINGNESS_CTE) + """
SELECT DISTINCT e.period, c.name, c.dimension, e.indicator
FROM eligible e JOIN catalog c ON e.indicator = c.indicator
WHERE e.role = 'target'
"""

PREDICTOR_OPTIONS_SQL = _with(PANEL_CTE, CATALOG_CTE, MISSINGNESS_CTE) + """
SELECT t.period, t.indicator AS target, p.indicator AS predictor, f.name || '-' || coalesce(f.dimension, '') AS label
FROM eligible t JOIN eligible p ON t.period = p.period AND p.role = 'predictor' AND p.indicator <> t.indicator
JOIN first_names f ON p.indicator = f.indicator
WHERE t.role = 'target'
"""

_NEIGHBOURS_CTE = """
nb AS (
  SELECT *,
    row_number() OVER w AS pos,
    last_value(CASE WHEN value IS NOT NULL THEN period END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
    last_value(value IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN value IS NOT NULL THEN period END IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt,
    first_value(value IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM series_grid
  WINDOW w AS (PARTITION BY entity, indicator ORDER BY period))
"""


def _filled(expr: str) -> str:
    return _with(PANEL_CTE, SERIES_GRID_CTE, _NEIGHBOURS_CTE) + f"""
, f AS (SELECT entity, indicator, period, value IS NULL AS imputed,
               CASE WHEN value IS NOT NULL THEN value ELSE {expr} END AS value FROM nb)
SELECT entity, indicator, period, value, imputed FROM f WHERE value IS NOT NULL
"""


_LINE = "pv + (nv - pv) * (period - pt) / (nt - pt)"

INTERPOLATE_LINEAR_SQL = _filled(f"CASE WHEN pv IS NOT NULL AND nv IS NOT NULL THEN {_LINE} ELSE coalesce(pv, nv) END")
INTERPOLATE_SLINEAR_SQL = _filled(f"CASE WHEN pv IS NOT NULL AND nv IS NOT NULL THEN {_LINE} END")
INTERPOLATE_NEAREST_SQL = _filled(
    "CASE WHEN pv IS NOT NULL AND nv IS NOT NULL THEN CASE WHEN period - pt <= nt - period THEN pv ELSE nv END END"
)
INTERPOLATE_STEP_SQL = _filled("CASE WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv END")

IMPUTED_PERIODS_SQL = _with(PANEL_CTE, SERIES_GRID_CTE) + """
SELECT entity, indicator,
       coalesce(list_sort(list(period) FILTER (WHERE value IS NULL)), []::INTEGER[]) AS periods
FROM series_grid GROUP BY entity, indicator
"""

COHORT_SERIES_INTERPOLATION_SQL = INTERPOLATE_LINEAR_SQL.replace(
    "series_grid AS (\n  SELECT * FROM panel WHERE",
    "series_grid AS (\n  SELECT * FROM panel WHERE entity IN (SELECT DISTINCT country_code FROM cohort) AND",
)

# Service log ---------------------------------------------------------------

_RECORD = r"^.*?Time Consumed\(s\)=(.*?) .*? scheme=<Schema\.(.*?): ''(.*?)''.*$"

RUNS_CTE = f"""
runs AS (
  SELECT ts, container,
         TRY_CAST(regexp_extract(line, '{_RECORD}', 1, 's') AS INTEGER) AS seconds,
         regexp_extract(line, '{_RECORD}', 2, 's') AS scheme,
         regexp_extract(line, '{_RECORD}', 3, 's') AS label,
         line
  FROM run_log WHERE contains(lower(line), 'time consumed(s)='))
"""

PARSE_RUN_LOG_SQL = _with(RUNS_CTE) + "SELECT ts, container, seconds, scheme, label FROM runs"

MEAN_RUNTIME_CTE = """
mean_runtime AS (
  SELECT scheme AS scheme_e, avg(seconds) AS avg_time_parsed FROM runs
  WHERE ts > (SELECT max(ts) FROM run_log) - INTERVAL 3 DAY AND ts <= (SELECT max(ts) FROM run_log)
  GROUP BY scheme)
"""

MEAN_RUNTIME_SQL = _with(RUNS_CTE, MEAN_RUNTIME_CTE) + "SELECT * FROM mean_runtime"

RUNTIME_JSON_ROUNDTRIP_SQL = MEAN_RUNTIME_SQL

RUNTIME_ESTIMATE_SQL = _with(RUNS_CTE, MEAN_RUNTIME_CTE) + """
SELECT s.scheme, coalesce(m.avg_time_parsed, 120.0) AS seconds
FROM (VALUES ('MANUAL'), ('AFS'), ('PCA')) s(scheme) LEFT JOIN mean_runtime m ON s.scheme = m.scheme_e
"""

SLIDING_RUNTIME_SQL = _with(RUNS_CTE) + """
, w AS (
  SELECT unnest(generate_series(date_trunc('hour', ts) - INTERVAL 71 HOUR, date_trunc('hour', ts), INTERVAL 1 HOUR)) AS window_start,
         scheme, seconds FROM runs)
SELECT window_start, window_start + INTERVAL 3 DAY AS window_end, scheme,
       CAST(count(*) AS BIGINT) AS runs, avg(seconds) AS avg_seconds
FROM w GROUP BY window_start, scheme
"""

RUN_RECORD_STREAM_SQL = PARSE_RUN_LOG_SQL

REQUEST_VALIDATION_SQL = _with(PANEL_CTE, CATALOG_CTE, MISSINGNESS_CTE, RUNS_CTE) + r"""
, ds_options AS (
  SELECT DISTINCT e.period, c.dataset FROM eligible e JOIN catalog c ON e.indicator = c.indicator
  JOIN datasets d ON c.dataset = d.dataset WHERE e.role = 'target'),
req0 AS (
  SELECT
    CASE WHEN regexp_matches(line, 'target_year=''(.*?)''', 's') THEN regexp_extract(line, 'target_year=''(.*?)''', 1, 's') END AS target_year,
    CASE WHEN regexp_matches(line, 'dataset=''(.*?)''', 's') THEN regexp_extract(line, 'dataset=''(.*?)''', 1, 's') END AS dataset,
    CASE WHEN regexp_matches(line, 'target=''(.*?)''', 's') THEN regexp_extract(line, 'target=''(.*?)''', 1, 's') END AS target,
    regexp_extract_all(regexp_extract(line, 'manual_predictors=\[(.*?)\]', 1, 's'), '''(.*?)''', 1) AS predictors
  FROM runs WHERE scheme <> ''),
req AS (SELECT DISTINCT *, TRY_CAST(target_year AS INTEGER) AS y FROM req0
        WHERE target_year IS NOT NULL AND dataset IS NOT NULL AND target IS NOT NULL),
listed AS (SELECT target_year, dataset, target, y, unnest(predictors) AS item FROM req)
SELECT DISTINCT * FROM (
  SELECT target_year, dataset, target, target_year AS item, 'year' AS reason FROM req
  WHERE y IS NULL OR y < 2000 OR y > 2019
  UNION ALL
  SELECT target_year, dataset, target, dataset, 'dataset' FROM req r
  WHERE NOT EXISTS (SELECT 1 FROM ds_options o WHERE o.period = r.y AND o.dataset = r.dataset)
  UNION ALL
  SELECT target_year, dataset, target, target, 'target' FROM req r
  WHERE NOT EXISTS (SELECT 1 FROM eligible e WHERE e.role = 'target' AND e.period = r.y AND e.indicator = r.target)
  UNION ALL
  SELECT target_year, dataset, target, item, 'predictor' FROM listed l
  WHERE item = target OR NOT EXISTS (
    SELECT 1 FROM eligible e WHERE e.role = 'predictor' AND e.period = l.y AND e.indicator = l.item))
"""

# Survey ----------------------------------------------------------------------

GEO_CTE = """
geo AS (
  SELECT DISTINCT ON (response_id) * FROM survey_responses
  WHERE gps_lon IS NOT NULL AND gps_lat IS NOT NULL)
"""

GEOLOCATED_RESPONSES_SQL = _with(GEO_CTE) + "SELECT response_id, gps_lon AS lon, gps_lat AS lat FROM geo"

FACTOR_FEATURES_SQL = _with(GEO_CTE) + """
SELECT response_id, 'q_fuel' AS question, coalesce(q_fuel, 'missing') AS answer, CAST(NULL AS DOUBLE) AS number FROM geo
UNION ALL SELECT response_id, 'q_water', coalesce(q_water, 'missing'), NULL FROM geo
UNION ALL SELECT response_id, 'q_travel_min', NULL, q_travel_min FROM geo
"""

SURVEY_JSON_READ_SQL = """
SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS row, * FROM survey_responses
"""

# Imputation design (default request) ----------------------------------------

_P = defaults.PERIOD
_T = defaults.TARGET

DESIGN_CTE = f"""
labels AS (SELECT entity, value AS label FROM panel WHERE period = {_P} AND indicator = '{_T}' AND value IS NOT NULL),
split AS (
  SELECT entity, 'train' AS role, label FROM labels
  UNION ALL
  SELECT DISTINCT entity, 'predict' AS role, CAST(NULL AS DOUBLE) AS label FROM panel
  WHERE entity IN (SELECT entity FROM members) AND entity NOT IN (SELECT entity FROM labels)),
ntrain AS (SELECT count(*) AS n FROM labels),
kept AS (
  SELECT indicator, (n - count(*)) * 100.0 / n AS percent FROM panel, ntrain
  WHERE period = {_P} AND indicator <> '{_T}' AND value IS NOT NULL AND entity IN (SELECT entity FROM labels)
  GROUP BY indicator, n HAVING (n - count(*)) * 100.0 / n < 30),
pruned AS (
  SELECT CAST({_P} AS INTEGER) AS period, '{_T}' AS target,
         CAST(row_number() OVER (ORDER BY percent, indicator) AS INTEGER) AS position, indicator, percent
  FROM kept),
cells AS (
  SELECT s.entity, s.role, f.indicator, p.value FROM split s CROSS JOIN pruned f
  LEFT JOIN panel p ON p.entity = s.entity AND p.indicator = f.indicator AND p.period = {_P}),
fstats AS (
  SELECT indicator, min(value) AS lo, max(value) AS hi, avg(value) AS mean FROM cells WHERE role = 'train' GROUP BY indicator),
mean_filled AS (
  SELECT c.entity, c.role, c.indicator, coalesce(c.value, s.mean) AS value, c.value IS NULL AS filled
  FROM cells c JOIN fstats s USING (indicator))
"""

_DESIGN = (PANEL_CTE, COHORT_CTE, DESIGN_CTE)

TRAIN_PREDICT_SPLIT_SQL = _with(*_DESIGN) + "SELECT entity, role, label FROM split"

PRUNE_PREDICTORS_SQL = _with(*_DESIGN) + "SELECT * FROM pruned"

MINMAX_SCALE_SQL = _with(*_DESIGN) + """
SELECT c.entity, c.indicator, c.value,
       (c.value - s.lo) / CASE WHEN s.hi - s.lo = 0 THEN 1 ELSE s.hi - s.lo END AS scaled
FROM cells c JOIN fstats s USING (indicator)
"""

IMPUTE_MEAN_SQL = _with(*_DESIGN) + "SELECT entity, indicator, value, filled FROM mean_filled"

COHORT_WEIGHTS_SQL = _with(*_DESIGN) + """
, t AS (SELECT entity, entity IN (SELECT entity FROM members) AS in_cohort FROM labels)
SELECT entity, in_cohort, 1.0 / count(*) OVER (PARTITION BY in_cohort) AS weight FROM t
"""

FEATURE_CORRELATION_SQL = _with(*_DESIGN) + """
, a AS (SELECT entity, indicator, value FROM mean_filled WHERE role = 'train')
SELECT x.indicator AS feature_a, y.indicator AS feature_b,
       CASE WHEN var_pop(x.value) > 1e-9 * (1 + abs(avg(x.value))) AND var_pop(y.value) > 1e-9 * (1 + abs(avg(y.value)))
            THEN greatest(-1.0, least(1.0, corr(x.value, y.value))) END AS corr
FROM a x JOIN a y ON x.entity = y.entity GROUP BY x.indicator, y.indicator
"""

NORMALIZED_RMSE_SQL = _with(*_DESIGN) + """
, s AS (SELECT avg(label) AS m, max(label) - min(label) AS r FROM labels),
b AS (SELECT CASE WHEN m <> 0 THEN 1.0 / m END AS by_mean, CASE WHEN r <> 0 THEN 1.0 / r END AS by_range FROM s)
SELECT 1.0 AS rmse,
       CASE WHEN by_mean IS NULL OR by_mean > 1 OR by_mean < 0 THEN by_range ELSE by_mean END AS rmse_norm
FROM b
"""

CATEGORY_IMPORTANCE_SQL = _with(PANEL_CTE, CATALOG_CTE, COHORT_CTE, DESIGN_CTE) + """
, pairs AS (SELECT DISTINCT category, indicator FROM catalog),
imp AS (SELECT indicator, 1.0 / (SELECT count(*) FROM pruned) AS importance FROM pruned)
SELECT p.category, sum(i.importance) AS importance FROM imp i JOIN pairs p USING (indicator) GROUP BY p.category
"""

MERGE_PREDICTIONS_SQL = _with(*_DESIGN) + """
, st AS (SELECT avg(label) AS m, min(label) AS lo, max(label) AS hi FROM labels),
cm AS (SELECT DISTINCT entity FROM panel WHERE entity IN (SELECT entity FROM members))
SELECT cm.entity,
       CASE WHEN l.label IS NOT NULL THEN l.label ELSE st.m END AS value,
       CASE WHEN l.label IS NOT NULL THEN NULL ELSE st.lo END AS lower,
       CASE WHEN l.label IS NOT NULL THEN NULL ELSE st.hi END AS upper,
       l.label IS NULL AS imputed
FROM cm LEFT JOIN labels l USING (entity) CROSS JOIN st
"""

SELECT_MANUAL_SQL = _with(*_DESIGN) + """
SELECT CAST(row_number() OVER (ORDER BY indicator) AS INTEGER) AS position, indicator FROM pruned
"""

SERVICE_LOAD_SQL = r"""
WITH access AS (
  SELECT DISTINCT ts, container, line,
         regexp_extract(line, '"[^"\s]+ ([^"\s]+) HTTP/[^"\s]*" ([0-9]{3})(?:[^0-9]|$)', ['path', 'status']) AS a
  FROM run_log)
SELECT date_trunc('hour', ts) AS hour, split_part(a.path, '?', 1) AS path, count(*) AS requests,
       count(*) FILTER (WHERE CAST(a.status AS INTEGER) >= 400) AS errors,
       count(*) FILTER (WHERE CAST(a.status AS INTEGER) >= 400) / count(*) AS error_rate, count(*) / 60 AS per_minute
FROM access WHERE a.status <> '' GROUP BY ALL
"""

# Entity similarity (default request) ----------------------------------------

SIM_CTE = f"""
sim_cells AS (
  SELECT entity, indicator, value FROM panel
  WHERE period = {defaults.PERIOD} AND value IS NOT NULL
    AND indicator IN (SELECT indicator FROM catalog WHERE dataset = '{defaults.DATASET}' AND category = '{defaults.CATEGORY}')
    AND entity IN (SELECT entity FROM members)),
pairs AS (
  SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS shared,
         var_pop(a.value) AS va, var_pop(b.value) AS vb, avg(a.value * a.value) AS qa, avg(b.value * b.value) AS qb,
         corr(a.value, b.value) AS r
  FROM sim_cells a JOIN sim_cells b ON a.indicator = b.indicator AND a.entity <> b.entity
  GROUP BY a.entity, b.entity),
all_pairs AS (
  SELECT a.entity AS entity_a, b.entity AS entity_b
  FROM (SELECT DISTINCT entity FROM sim_cells) a JOIN (SELECT DISTINCT entity FROM sim_cells) b ON a.entity <> b.entity),
scored AS (
  SELECT ap.entity_a, ap.entity_b, CAST(coalesce(p.shared, 0) AS BIGINT) AS shared,
         CASE WHEN p.shared >= 2 AND p.va > 1e-12 * p.qa AND p.vb > 1e-12 * p.qb
              THEN greatest(-1.0, least(1.0, p.r)) END AS corr
  FROM all_pairs ap LEFT JOIN pairs p USING (entity_a, entity_b))
"""

ENTITY_CORRELATION_SQL = _with(PANEL_CTE, CATALOG_CTE, COHORT_CTE, SIM_CTE) + (
    "SELECT entity_a, entity_b, shared, corr FROM scored WHERE entity_a < entity_b"
)

SIMILAR_ENTITIES_SQL = _with(PANEL_CTE, CATALOG_CTE, COHORT_CTE, SIM_CTE) + """
SELECT entity_a AS anchor, entity_b AS entity, corr,
       CAST(row_number() OVER (PARTITION BY entity_a ORDER BY corr DESC NULLS LAST, entity_b) AS INTEGER) AS rank
FROM scored
"""

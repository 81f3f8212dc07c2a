"""DuckDB SQL stating what the jobs return, used to test them.

Each constant is a query over views named after the input tables
(``observations``, ``catalog_pages``, ``existing_files``, ``tile_layout``).
Templates take ``{current_year}`` and ``{data_type}`` through ``str.format``.
The SQL is written from the job semantics, independently of the Spark code.
"""

# Typed observation rows: data type from the file name, UTC day of the instant.
_SCAN = """
scan AS (
    SELECT CASE WHEN contains(lower(file_name), 'forest') THEN 'forest'
                WHEN contains(lower(file_name), 'vegetation') THEN 'vegetation' END AS data_type,
           REGION_NR AS region,
           CAST(timezone('UTC', date) AS DATE) AS day,
           vhi_mean, availability_percentage, file_name, published_at
    FROM observations
),
typed AS (SELECT * FROM scan WHERE data_type IS NOT NULL)"""

_TIMELINE = _SCAN + """,
timeline AS (
    SELECT data_type, region, day AS date, CAST(dayofyear(day) AS INTEGER) AS day_of_year, avg(vhi_mean) AS vhi
    FROM typed WHERE availability_percentage > 40
    GROUP BY data_type, region, day
)"""

# Current year and history of one data type, with ISO weeks and NaN as NULL.
_SLICES = _TIMELINE + """,
one AS (
    SELECT region, date, day_of_year, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
           CASE WHEN isnan(vhi) THEN NULL ELSE vhi END AS v, vhi
    FROM timeline WHERE data_type = '{data_type}'
),
cur AS (SELECT * FROM one WHERE year(date) = {current_year}),
hist AS (SELECT * FROM one WHERE year(date) < {current_year})"""

_WEEKLY = _SLICES + """,
wmean AS (SELECT region, week_of_year, avg(v) AS vhi FROM cur GROUP BY region, week_of_year),
wbase AS (
    SELECT region, week_of_year, quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.6, 0.7, 0.8, 0.9]) AS q
    FROM hist GROUP BY region, week_of_year
),
wcmp AS (
    SELECT m.region, m.week_of_year, m.vhi,
           b.q[1] AS p10, b.q[2] AS p20, b.q[3] AS p30, b.q[4] AS p40,
           b.q[5] AS p60, b.q[6] AS p70, b.q[7] AS p80, b.q[8] AS p90
    FROM wmean m LEFT JOIN wbase b USING (region, week_of_year)
)"""

_DAILY = _SLICES + """,
dbase AS (SELECT region, day_of_year, quantile_cont(v, [0.1, 0.9]) AS q FROM hist GROUP BY region, day_of_year),
dcmp AS (
    SELECT c.region, c.date, c.day_of_year, c.vhi, b.q[1] AS p10, b.q[2] AS p90
    FROM cur c LEFT JOIN dbase b USING (region, day_of_year)
)"""

_CLASS = """CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL
     WHEN {v} < 20 THEN '{c1}' WHEN {v} < 40 THEN '{c2}' WHEN {v} < 60 THEN '{c3}'
     WHEN {v} < 80 THEN '{c4}' ELSE '{c5}' END"""

_RANK = """CASE WHEN {v} IS NULL OR isnan({v}) THEN NULL
     WHEN {v} < 20 THEN 1 WHEN {v} < 40 THEN 2 WHEN {v} < 60 THEN 3 WHEN {v} < 80 THEN 4 ELSE 5 END"""

_NAMES = dict(c1="Severe stress", c2="Poor / dry", c3="Near-normal", c4="Good", c5="Very healthy")


def _class(v: str) -> str:
    return _CLASS.format(v=v, **_NAMES).replace("{", "{{").replace("}", "}}")


def _rank(v: str) -> str:
    return _RANK.format(v=v)


_PAIRS = _WEEKLY + """,
lined AS (
    SELECT region, week_of_year, vhi,
           lead(week_of_year) OVER (PARTITION BY region ORDER BY week_of_year) AS week_of_year_end,
           lead(vhi) OVER (PARTITION BY region ORDER BY week_of_year) AS vhi_end
    FROM wcmp
),
pairs AS (
    SELECT region, week_of_year, week_of_year_end, vhi, vhi_end FROM lined
    WHERE week_of_year_end IS NOT NULL AND vhi IS NOT NULL AND vhi_end IS NOT NULL
      AND week_of_year >= 20 AND week_of_year_end <= 30
),
thresholds AS (SELECT unnest([20.0, 40.0, 60.0, 80.0]) AS t),
crossings AS (
    SELECT p.region, p.week_of_year, t.t AS threshold,
           p.week_of_year + (t.t - p.vhi) / (p.vhi_end - p.vhi) * (p.week_of_year_end - p.week_of_year) AS crossing_week,
           CASE WHEN p.vhi_end > p.vhi THEN 'up' ELSE 'down' END AS direction
    FROM pairs p JOIN thresholds t ON t.t > least(p.vhi, p.vhi_end) AND t.t < greatest(p.vhi, p.vhi_end)
),
points AS (
    SELECT region, week_of_year AS pair, CAST(week_of_year AS DOUBLE) AS x, vhi AS y FROM pairs
    UNION ALL SELECT region, week_of_year, CAST(week_of_year_end AS DOUBLE), vhi_end FROM pairs
    UNION ALL SELECT region, week_of_year, crossing_week, threshold FROM crossings
),
pieces AS (
    SELECT region, x AS week_of_year, lead(x) OVER w AS week_of_year_end, y AS vhi, lead(y) OVER w AS vhi_end
    FROM points WINDOW w AS (PARTITION BY region, pair ORDER BY x)
),
segments AS (
    SELECT region, week_of_year, week_of_year_end, vhi, vhi_end,
           """ + _class("((vhi + vhi_end) / 2)") + """ AS vhi_class
    FROM pieces WHERE week_of_year_end IS NOT NULL
)"""

DAILY_TIMELINE = "WITH " + _TIMELINE + "\nSELECT * FROM timeline"

OBSERVATION_SCAN = "WITH " + _SCAN + """
SELECT data_type, region, day, vhi_mean, availability_percentage, file_name FROM typed"""

QUALITY_GATE = "WITH " + _SCAN + """
SELECT data_type, region, count(*) AS n_rows,
       count(*) FILTER (WHERE availability_percentage > 40) AS n_passed,
       count(*) FILTER (WHERE availability_percentage = 40) AS n_at_threshold,
       count(*) FILTER (WHERE availability_percentage IS NULL) AS n_null_availability
FROM typed GROUP BY data_type, region"""

AVAILABILITY_PROFILE = "WITH " + _SCAN + """
SELECT data_type, region, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       count(*) AS n_rows, count(*) FILTER (WHERE availability_percentage > 40) AS n_passed,
       count(*) FILTER (WHERE availability_percentage > 40) / count(*) AS pass_share,
       avg(availability_percentage) AS mean_availability
FROM typed GROUP BY ALL"""

OBSERVATION_QUARANTINE = """
SELECT *, CASE
    WHEN NOT (contains(lower(file_name), 'forest') OR contains(lower(file_name), 'vegetation')) THEN 'no_data_type'
    WHEN vhi_mean IS NULL OR isnan(vhi_mean) THEN 'missing_vhi'
    WHEN vhi_mean < 0 OR vhi_mean > 100 THEN 'vhi_out_of_range'
    WHEN availability_percentage IS NULL THEN 'missing_availability'
    WHEN availability_percentage < 0 OR availability_percentage > 100 THEN 'availability_out_of_range'
    END AS reason
FROM observations WHERE reason IS NOT NULL"""

DUPLICATE_OBSERVATIONS = """
SELECT REGION_NR, date, vhi_mean, availability_percentage, file_name, published_at, count(*) AS copies
FROM observations GROUP BY ALL HAVING count(*) > 1"""

REVISED_OBSERVATIONS = "WITH " + _SCAN + """
SELECT data_type, region, day, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
       min(vhi_mean) FILTER (WHERE NOT isnan(vhi_mean)) AS min_vhi,
       max(vhi_mean) FILTER (WHERE NOT isnan(vhi_mean)) AS max_vhi,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM typed GROUP BY data_type, region, day HAVING count(DISTINCT file_name) >= 2"""

LATE_ARRIVALS = """
SELECT file_name, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(published_at) - epoch_us(date) > 30 * 86400000000) AS n_late,
       CAST(floor(max(epoch_us(published_at) - epoch_us(date)) / 86400000000) AS BIGINT) AS max_delay_days
FROM observations GROUP BY file_name"""

CALENDAR_KEYS = "WITH " + _TIMELINE + """
SELECT data_type, region, date, CAST(year(date) AS INTEGER) AS year, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year
FROM timeline"""

REGION_YEAR_SUMMARY = "WITH " + _TIMELINE + """,
t AS (SELECT *, CASE WHEN isnan(vhi) THEN NULL ELSE vhi END AS v FROM timeline)
SELECT data_type, region, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days, count(v) AS n_valued,
       avg(v) AS mean_vhi, min(v) AS min_vhi, max(v) AS max_vhi
FROM t GROUP BY ALL"""

ROLLING_7DAY_MEAN = "WITH " + _TIMELINE + """,
t AS (SELECT *, CASE WHEN isnan(vhi) THEN NULL ELSE vhi END AS v FROM timeline)
SELECT data_type, region, date, vhi,
       CAST(count(v) OVER w AS INTEGER) AS n_in_window, avg(v) OVER w AS vhi_7d
FROM t WINDOW w AS (PARTITION BY data_type, region ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

TIMELINE_COVERAGE_GAPS = "WITH " + _TIMELINE + """,
t AS (SELECT *, lag(date) OVER (PARTITION BY data_type, region ORDER BY date) AS prev FROM timeline)
SELECT data_type, region, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS gap_days
FROM t WHERE date - prev > 1"""

FOREST_VS_VEGETATION_GAP = "WITH " + _TIMELINE + """
SELECT f.region, f.date, f.vhi AS forest_vhi, g.vhi AS vegetation_vhi, f.vhi - g.vhi AS diff
FROM timeline f JOIN timeline g ON f.region = g.region AND f.date = g.date
WHERE f.data_type = 'forest' AND g.data_type = 'vegetation'"""

SEASONAL_PEAK_WEEK = "WITH " + _TIMELINE + """,
w AS (
    SELECT data_type, region, year(date) AS year, weekofyear(date) AS week,
           avg(CASE WHEN isnan(vhi) THEN NULL ELSE vhi END) AS wv
    FROM timeline GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY data_type, region, year ORDER BY wv DESC, week) AS rn,
           count(*) OVER (PARTITION BY data_type, region, year) AS n
    FROM w WHERE wv IS NOT NULL
)
SELECT data_type, region, CAST(year AS INTEGER) AS year, CAST(week AS INTEGER) AS peak_week, wv AS peak_vhi,
       CAST(n AS INTEGER) AS n_weeks
FROM r WHERE rn = 1"""

DAILY_BASELINE = "WITH " + _DAILY + """
SELECT region, day_of_year, q[1] AS p10, q[2] AS p90 FROM dbase"""

DAILY_VS_HISTORY = "WITH " + _DAILY + "\nSELECT * FROM dcmp"

WEEKLY_MEAN = "WITH " + _WEEKLY + "\nSELECT * FROM wmean"

WEEKLY_BASELINE = "WITH " + _WEEKLY + """
SELECT region, week_of_year, q[1] AS p10, q[2] AS p20, q[3] AS p30, q[4] AS p40,
       q[5] AS p60, q[6] AS p70, q[7] AS p80, q[8] AS p90
FROM wbase"""

WEEKLY_VS_HISTORY = "WITH " + _WEEKLY + "\nSELECT * FROM wcmp"

HISTORY_DEPTH = "WITH " + _SLICES + """
SELECT region, week_of_year, count(v) AS n_values, count(DISTINCT year(date)) AS n_years,
       CAST(min(year(date)) AS INTEGER) AS first_year, CAST(max(year(date)) AS INTEGER) AS last_year
FROM hist GROUP BY region, week_of_year"""

YEAR_OVER_YEAR_WEEKLY = "WITH " + _SLICES + """,
this AS (SELECT region, week_of_year, avg(v) AS vhi FROM cur GROUP BY ALL),
prev AS (SELECT region, week_of_year, avg(v) AS vhi FROM one WHERE year(date) = {current_year} - 1 GROUP BY ALL)
SELECT t.region, t.week_of_year, t.vhi, p.vhi AS vhi_last_year, t.vhi - p.vhi AS change
FROM this t LEFT JOIN prev p USING (region, week_of_year)"""

SEASON_WINDOW = "WITH " + _WEEKLY + "\nSELECT * FROM wcmp WHERE week_of_year BETWEEN 20 AND 30"

SEASON_BANDS = "WITH " + _WEEKLY + """,
win AS (SELECT * FROM wcmp WHERE week_of_year BETWEEN 20 AND 30)
SELECT region, week_of_year, '10-90' AS band, 1 AS band_rank, p10 AS lower, p90 AS upper, vhi FROM win
UNION ALL SELECT region, week_of_year, '20-80', 2, p20, p80, vhi FROM win
UNION ALL SELECT region, week_of_year, '30-70', 3, p30, p70, vhi FROM win
UNION ALL SELECT region, week_of_year, '40-60', 4, p40, p60, vhi FROM win"""

DAILY_BAND_EXCEEDANCE = "WITH " + _DAILY + """,
s AS (
    SELECT region, date, vhi, p10, p90,
           CASE WHEN NOT isnan(vhi) AND vhi < p10 THEN 'below' WHEN NOT isnan(vhi) AND vhi > p90 THEN 'above' END AS side
    FROM dcmp
)
SELECT *, CASE WHEN side = 'below' THEN vhi - p10 ELSE vhi - p90 END AS margin FROM s WHERE side IS NOT NULL"""

WEEKLY_VS_HISTORY_ALL_TYPES = "WITH " + _TIMELINE + """,
one AS (
    SELECT data_type, region, date, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
           CASE WHEN isnan(vhi) THEN NULL ELSE vhi END AS v
    FROM timeline
),
wmean AS (SELECT data_type, region, week_of_year, avg(v) AS vhi FROM one WHERE year(date) = {current_year} GROUP BY ALL),
wbase AS (
    SELECT data_type, region, week_of_year, quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.6, 0.7, 0.8, 0.9]) AS q
    FROM one WHERE year(date) < {current_year} GROUP BY ALL
),
allcmp AS (
    SELECT m.data_type, m.region, m.week_of_year, m.vhi,
           b.q[1] AS p10, b.q[2] AS p20, b.q[3] AS p30, b.q[4] AS p40,
           b.q[5] AS p60, b.q[6] AS p70, b.q[7] AS p80, b.q[8] AS p90
    FROM wmean m LEFT JOIN wbase b USING (data_type, region, week_of_year)
)"""

_ALL = WEEKLY_VS_HISTORY_ALL_TYPES
WEEKLY_VS_HISTORY_ALL_TYPES = _ALL + "\nSELECT * FROM allcmp"

BELOW_BASELINE_ALERTS = _ALL + """
SELECT data_type, region, week_of_year, vhi, p10, p90,
       CASE WHEN vhi < p10 THEN 'below_p10' WHEN vhi > p90 THEN 'above_p90' END AS alert
FROM allcmp WHERE alert IS NOT NULL"""

DROUGHT_SPELLS = "WITH " + _WEEKLY + """,
dry AS (
    SELECT region, week_of_year, vhi,
           week_of_year - row_number() OVER (PARTITION BY region ORDER BY week_of_year) AS run
    FROM wcmp WHERE vhi < p20
)
SELECT region, min(week_of_year) AS start_week, max(week_of_year) AS end_week,
       CAST(max(week_of_year) - min(week_of_year) + 1 AS INTEGER) AS n_weeks, min(vhi) AS min_vhi
FROM dry GROUP BY region, run"""

WEEKLY_PERCENTILE_RANK = "WITH " + _WEEKLY + """,
h AS (SELECT region, week_of_year, v FROM hist WHERE v IS NOT NULL)
SELECT m.region, m.week_of_year, m.vhi, count(h.v) AS n_history,
       CASE WHEN count(h.v) > 0 AND m.vhi IS NOT NULL THEN
           (count(*) FILTER (WHERE h.v < m.vhi) + 0.5 * count(*) FILTER (WHERE h.v = m.vhi)) / count(h.v) END AS pct_rank
FROM wmean m LEFT JOIN h USING (region, week_of_year)
GROUP BY m.region, m.week_of_year, m.vhi"""

ANOMALY_ZSCORE = "WITH " + _WEEKLY + """,
s AS (SELECT region, week_of_year, avg(v) AS hist_mean, stddev_samp(v) AS hist_std FROM hist WHERE v IS NOT NULL GROUP BY ALL)
SELECT m.region, m.week_of_year, m.vhi, s.hist_mean, s.hist_std,
       CASE WHEN s.hist_std <> 0 THEN (m.vhi - s.hist_mean) / s.hist_std END AS z
FROM wmean m LEFT JOIN s USING (region, week_of_year)"""

WEEKLY_GAP_INTERPOLATION = "WITH " + _WEEKLY + """,
val AS (
    SELECT region, week_of_year AS w0, vhi AS v0,
           lead(week_of_year) OVER (PARTITION BY region ORDER BY week_of_year) AS w1,
           lead(vhi) OVER (PARTITION BY region ORDER BY week_of_year) AS v1
    FROM wmean WHERE vhi IS NOT NULL
),
weeks AS (SELECT *, unnest(range(w0, coalesce(w1, w0 + 1))) AS week_of_year FROM val)
SELECT region, CAST(week_of_year AS INTEGER) AS week_of_year,
       CASE WHEN week_of_year = w0 THEN v0 ELSE v0 + (week_of_year - w0) / (w1 - w0) * (v1 - v0) END AS vhi,
       week_of_year <> w0 AS filled
FROM weeks"""

DAILY_CLASSES = "WITH " + _DAILY + """
SELECT region, date, vhi, """ + _class("vhi") + """ AS vhi_class, """ + _rank("vhi") + """ AS class_rank FROM dcmp"""

DAILY_CLASS_SHARE = DAILY_CLASSES.replace("\nSELECT region, date, vhi,", ",\nc AS (SELECT region, date, vhi,", 1) + """)
SELECT region, vhi_class, count(*) AS n_days, count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM c WHERE vhi_class IS NOT NULL GROUP BY region, vhi_class"""

CLASS_TRANSITIONS = "WITH " + _WEEKLY + """,
p AS (SELECT vhi, lead(vhi) OVER (PARTITION BY region ORDER BY week_of_year) AS nv FROM wmean)
SELECT """ + _class("vhi") + """ AS from_class, """ + _class("nv") + """ AS to_class, count(*) AS n_pairs
FROM p WHERE vhi IS NOT NULL AND nv IS NOT NULL GROUP BY ALL"""

WEEKLY_PAIRS = "WITH " + _PAIRS + "\nSELECT * FROM pairs"

THRESHOLD_CROSSINGS = "WITH " + _PAIRS + "\nSELECT * FROM crossings"

CLASSIFIED_SEGMENTS = "WITH " + _PAIRS + "\nSELECT * FROM segments"

SEGMENT_LEGEND = "WITH " + _PAIRS + """,
legend AS (
    SELECT * FROM (VALUES ('Severe stress', 1, '#7f0000'), ('Poor / dry', 2, '#d7301f'), ('Near-normal', 3, '#fdae61'),
                          ('Good', 4, '#66bd63'), ('Very healthy', 5, '#1a9850')) t(vhi_class, class_rank, colour)
),
seglegend AS (SELECT s.*, l.class_rank, l.colour FROM segments s LEFT JOIN legend l USING (vhi_class))
SELECT * FROM seglegend"""

CLASS_WEEK_SHARE = SEGMENT_LEGEND.replace("\nSELECT * FROM seglegend", "") + """,
regions AS (SELECT DISTINCT region FROM segments),
grid AS (SELECT r.region, l.vhi_class, l.class_rank FROM regions r, legend l),
w AS (SELECT region, vhi_class, sum(week_of_year_end - week_of_year) AS weeks FROM segments GROUP BY ALL),
g AS (SELECT g.region, g.vhi_class, g.class_rank, coalesce(w.weeks, 0.0) AS weeks FROM grid g LEFT JOIN w USING (region, vhi_class))
SELECT region, vhi_class, class_rank, weeks, weeks / sum(weeks) OVER (PARTITION BY region) AS share FROM g"""

_TILES = """
tiles AS (
    SELECT TRY_CAST(split_part(tile_id, '|', 1) AS BIGINT) AS code,
           regexp_replace(regexp_replace(substr(tile_id, strpos(tile_id, '|') + 1), '\\r\\n|\\r|\\n', ' ', 'g'),
                          '^\\s+|\\s+$', '', 'g') AS name,
           "row", col
    FROM tile_layout
)"""

REGION_TILES = "WITH " + _TILES + "\nSELECT * FROM tiles"

REGION_LABELS = "WITH " + _TIMELINE + "," + _TILES + """
SELECT r.region, coalesce(t.name, '') AS label, t.code IS NOT NULL AS on_map
FROM (SELECT DISTINCT region FROM timeline) r LEFT JOIN tiles t ON t.code = r.region"""

TILE_PLACEMENT = "WITH " + _WEEKLY + "," + _TILES + """
SELECT c.region, t.name, t."row", t.col, c.week_of_year, c.vhi, c.p10, c.p20, c.p30, c.p40, c.p60, c.p70, c.p80, c.p90
FROM wcmp c JOIN tiles t ON t.code = c.region"""

TILE_LATEST_CLASS = "WITH " + _WEEKLY + "," + _TILES + """,
latest AS (SELECT region, max(week_of_year) AS latest_week, arg_max(vhi, week_of_year) AS vhi FROM wmean WHERE vhi IS NOT NULL GROUP BY region)
SELECT t.code, t.name, t."row", t.col, l.latest_week, l.vhi, """ + _class("l.vhi") + """ AS vhi_class, """ + _rank("l.vhi") + """ AS class_rank
FROM tiles t LEFT JOIN latest l ON l.region = t.code"""

CHART_TABLES_EXPORT = SEGMENT_LEGEND.replace("\nSELECT * FROM seglegend", "") + "," + _TILES + """
SELECT s.region, t.name, t."row", t.col, s.week_of_year, s.week_of_year_end, s.vhi, s.vhi_end, s.vhi_class, s.class_rank, s.colour
FROM seglegend s JOIN tiles t ON t.code = s.region"""

TIMELINE_TABLES = DAILY_TIMELINE

# Catalog pages: the valid fetch per page (latest fetched_at, then larger page_id)
# and its items, assets and mirror routing.
_CATALOG = """
pages AS (
    SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS valid FROM catalog_pages
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY collection, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM pages WHERE valid
    ) WHERE rn = 1
),
feats AS (
    SELECT collection, page_no, json_extract(body, '$.features') AS f
    FROM chosen WHERE json_type(body, '$.features') = 'ARRAY'
),
positions AS (SELECT collection, page_no, f, unnest(range(CAST(json_array_length(f) AS BIGINT))) AS i FROM feats),
items AS (
    SELECT collection, page_no, CAST(i AS INTEGER) AS item_pos, json_extract(f, '$[' || i || ']') AS item
    FROM positions
),
item_rows AS (
    SELECT collection, page_no, item_pos, item ->> 'id' AS item_id, item ->> 'collection' AS item_collection,
           TRY_CAST(item -> 'properties' ->> 'datetime' AS TIMESTAMPTZ) AS item_datetime,
           CAST(coalesce(len(json_keys(item, '$.assets')), 0) AS INTEGER) AS asset_count, item
    FROM items
),
asset_keys AS (
    SELECT collection, page_no, item_pos, item_id, item,
           unnest(json_keys(item, '$.assets')) AS asset_key,
           unnest(range(CAST(len(json_keys(item, '$.assets')) AS BIGINT))) AS asset_pos
    FROM item_rows
),
assets AS (
    SELECT collection, page_no, item_pos, CAST(asset_pos AS INTEGER) AS asset_pos, asset_key, item_id,
           (item -> 'assets' -> asset_key) ->> 'type' AS type, (item -> 'assets' -> asset_key) ->> 'href' AS href
    FROM asset_keys
),
parquet AS (
    SELECT collection, page_no, item_pos, asset_pos, asset_key, item_id, href
    FROM assets WHERE type = 'application/vnd.apache.parquet'
),
routed AS (
    SELECT collection, page_no, item_pos, asset_pos, href, file_name,
           CASE WHEN contains(lower(file_name), 'forest') THEN 'forest'
                WHEN contains(lower(file_name), 'vegetation') THEN 'vegetation' END AS data_type
    FROM (SELECT *, regexp_extract(href, '[^/]*$') AS file_name FROM parquet)
),
routing AS (SELECT *, concat_ws('/', 'parquet_files', data_type, file_name) AS target_path FROM routed),
ranked_targets AS (
    SELECT *,
           row_number() OVER (PARTITION BY target_path ORDER BY page_no, item_pos, asset_pos, collection) AS first_rn,
           row_number() OVER (PARTITION BY target_path ORDER BY page_no DESC, item_pos DESC, asset_pos DESC,
                              collection DESC) AS last_rn
    FROM routing
),
manifest AS (
    SELECT target_path, href, file_name, data_type FROM ranked_targets
    WHERE CASE WHEN coalesce(contains(file_name, '_current_'), false) THEN last_rn = 1 ELSE first_rn = 1 END
)"""

CATALOG_ITEMS = "WITH " + _CATALOG + """
SELECT collection, page_no, item_pos, item_id, item_collection, item_datetime, asset_count FROM item_rows"""

CATALOG_PAGE_VALIDATION = "WITH " + _CATALOG + """
SELECT page_id, collection, page_no, fetched_at,
       CASE WHEN body IS NULL THEN 'missing_body' WHEN NOT valid THEN 'invalid_json' ELSE 'refetched' END AS reason
FROM pages WHERE page_id NOT IN (SELECT page_id FROM chosen)"""

CATALOG_ITEM_SEARCH = "WITH " + _CATALOG + """
SELECT collection, page_no, item_pos, item_id, item_datetime FROM item_rows
WHERE item_collection = 'eo.vhi.regions.v1'
  AND item_datetime >= TIMESTAMPTZ '{current_year}-01-01 00:00:00+00'
  AND item_datetime <= TIMESTAMPTZ '{current_year}-12-31 23:59:59+00'"""

PARQUET_ASSETS = "WITH " + _CATALOG + "\nSELECT * FROM parquet"

ASSET_ROUTING = "WITH " + _CATALOG + "\nSELECT * FROM routing"

ASSET_MANIFEST = "WITH " + _CATALOG + "\nSELECT * FROM manifest"

INGEST_PLAN = "WITH " + _CATALOG + """
SELECT m.target_path, m.href, m.file_name, m.data_type,
       CASE WHEN e.path IS NULL THEN 'missing' WHEN contains(m.file_name, '_current_') THEN 'refresh' END AS reason
FROM manifest m LEFT JOIN existing_files e ON e.path = m.target_path
WHERE reason IS NOT NULL"""

# Weekly alerts of one data type from on-time rows only: a current-year row
# published more than 14 days after its ISO week closes (Monday 00:00 UTC
# after the week) is left out.
STREAMING_WEEKLY_ALERTS = """
WITH rows AS (
    SELECT REGION_NR AS region, CAST(timezone('UTC', date) AS DATE) AS day, vhi_mean, published_at
    FROM observations
    WHERE availability_percentage > 40 AND contains(lower(file_name), 'forest')
),
kept AS (
    SELECT * FROM rows
    WHERE NOT (year(day) = {current_year}
               AND epoch_us(published_at) > epoch_us(CAST(date_trunc('week', day) + INTERVAL 21 DAY AS TIMESTAMP)))
),
timeline AS (SELECT region, day AS date, avg(vhi_mean) AS vhi FROM kept GROUP BY region, day),
one AS (
    SELECT region, date, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
           CASE WHEN isnan(vhi) THEN NULL ELSE vhi END AS v
    FROM timeline
),
wmean AS (SELECT region, week_of_year, avg(v) AS vhi FROM one WHERE year(date) = {current_year} GROUP BY ALL),
wbase AS (
    SELECT region, week_of_year, quantile_cont(v, [0.1, 0.9]) AS q
    FROM one WHERE year(date) < {current_year} GROUP BY ALL
),
cmp AS (
    SELECT m.region, m.week_of_year, m.vhi, b.q[1] AS p10, b.q[2] AS p90
    FROM wmean m LEFT JOIN wbase b USING (region, week_of_year)
)
SELECT region, week_of_year, vhi, p10, p90,
       CASE WHEN vhi < p10 THEN 'below_p10' WHEN vhi > p90 THEN 'above_p90' END AS alert
FROM cmp WHERE alert IS NOT NULL"""

# Connected dry tiles (class rank 1 or 2) that share a grid edge, by
# reachability over the adjacency edges; the cluster id is the smallest code.
DROUGHT_TILE_CLUSTERS = TILE_LATEST_CLASS.replace(
    "\nSELECT t.code, t.name, t.\"row\", t.col, l.latest_week",
    ",\nlatest_class AS (SELECT t.code, t.name, t.\"row\", t.col, l.latest_week", 1) + """),
dry AS (SELECT code, "row", col FROM latest_class WHERE class_rank IN (1, 2)),
edges AS (
    SELECT a.code AS src, b.code AS dst FROM dry a JOIN dry b
    ON abs(a."row" - b."row") + abs(a.col - b.col) = 1
),
reach(code, label) AS (
    SELECT code, code FROM dry
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.code
),
cluster AS (SELECT code, min(label) AS cluster_id FROM reach GROUP BY code)
SELECT code, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS INTEGER) AS cluster_size FROM cluster"""
DROUGHT_TILE_CLUSTERS = DROUGHT_TILE_CLUSTERS.replace("WITH ", "WITH RECURSIVE ", 1)

WEEKLY_BANDS = "WITH " + _WEEKLY + """
SELECT region, week_of_year, '10-90' AS band, 1 AS band_rank, p10 AS lower, p90 AS upper, vhi FROM wcmp
UNION ALL SELECT region, week_of_year, '20-80', 2, p20, p80, vhi FROM wcmp
UNION ALL SELECT region, week_of_year, '30-70', 3, p30, p70, vhi FROM wcmp
UNION ALL SELECT region, week_of_year, '40-60', 4, p40, p60, vhi FROM wcmp"""

DAILY_TILE_BANDS = "WITH " + _DAILY + "," + _TILES + """
SELECT d.region, t.name, t."row", t.col, d.date, d.day_of_year, d.vhi, d.p10, d.p90
FROM dcmp d JOIN tiles t ON t.code = d.region"""

TIMELINE_CHANGES = "WITH " + _TIMELINE + """,
earlier AS (
    SELECT data_type, region, day AS date, avg(vhi_mean) AS vhi FROM typed
    WHERE availability_percentage > 40 AND published_at < TIMESTAMPTZ '{cutoff}' GROUP BY ALL
)
SELECT t.data_type, t.region, t.date, CASE WHEN e.region IS NULL THEN 'added' ELSE 'changed' END AS change,
       e.vhi AS vhi_before, t.vhi AS vhi_after
FROM timeline t LEFT JOIN earlier e USING (data_type, region, date)
WHERE e.region IS NULL OR (e.vhi IS DISTINCT FROM t.vhi AND NOT coalesce(abs(e.vhi - t.vhi) <= 0.000001, false))"""

MIRROR_STORE_REFRESH = "WITH " + _SCAN + """
SELECT file_name, data_type, count(*) AS n_rows, min(day) AS first_day, max(day) AS last_day,
       CASE WHEN min(published_at) >= TIMESTAMPTZ '{cutoff}' THEN 'added'
            WHEN max(published_at) >= TIMESTAMPTZ '{cutoff}' THEN 'replaced' ELSE 'kept' END AS action
FROM typed GROUP BY file_name, data_type"""

ALERT_RECORD_BY_YEAR = "WITH " + _TIMELINE + """,
one AS (
    SELECT data_type, region, year(date) AS year, weekofyear(date) AS week, CASE WHEN isnan(vhi) THEN NULL ELSE vhi END AS v
    FROM timeline
),
weeks AS (SELECT data_type, region, year, week, avg(v) AS vhi FROM one GROUP BY ALL),
judged AS (
    SELECT w.data_type, w.region, w.year, w.week, w.vhi, quantile_cont(h.v, [0.1, 0.9]) AS q
    FROM weeks w LEFT JOIN one h
      ON h.data_type = w.data_type AND h.region = w.region AND h.week = w.week AND h.year < w.year
    GROUP BY w.data_type, w.region, w.year, w.week, w.vhi
)
SELECT data_type, region, CAST(year AS INTEGER) AS year, count(*) FILTER (WHERE vhi IS NOT NULL AND q[1] IS NOT NULL) AS n_weeks,
       count(*) FILTER (WHERE vhi < q[1]) AS n_below, count(*) FILTER (WHERE vhi > q[2]) AS n_above,
       n_below / nullif(n_weeks, 0) AS below_share
FROM judged GROUP BY data_type, region, year"""

# The weekly comparison twice: from all rows, and from those published before their week closed.
_STATE = """
SELECT region, week, avg(v) FILTER (WHERE year = {current_year}) AS vhi, count(*) FILTER (WHERE year = {current_year}) AS days,
       quantile_cont(v, 0.1) FILTER (WHERE year < {current_year}) AS p10,
       quantile_cont(v, 0.9) FILTER (WHERE year < {current_year}) AS p90
FROM (SELECT region, weekofyear(day) AS week, year(day) AS year, CASE WHEN isnan(avg(vhi_mean)) THEN NULL ELSE avg(vhi_mean) END AS v
      FROM replayed WHERE {{known}} GROUP BY region, day)
GROUP BY region, week"""

ALERT_REPLAY = "WITH " + _SCAN + """,
closes AS (
    SELECT weekofyear(d) AS week, timezone('UTC', date_trunc('week', max(d)) + INTERVAL 7 DAY) AS closes_at
    FROM (SELECT unnest(range(TIMESTAMP '{current_year}-01-01', TIMESTAMP '{current_year}-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d)
    GROUP BY 1
),
replayed AS (
    SELECT t.*, coalesce(t.published_at < c.closes_at, false) AS on_time FROM typed t LEFT JOIN closes c ON c.week = weekofyear(t.day)
    WHERE data_type = '{data_type}' AND availability_percentage > 40
),
final AS (""" + _STATE.replace("{{known}}", "true") + """),
at_close AS (""" + _STATE.replace("{{known}}", "on_time") + """)
SELECT f.region, CAST(f.week AS INTEGER) AS week_of_year,
       a.vhi AS vhi_first, CASE WHEN a.vhi < a.p10 THEN 'below_p10' WHEN a.vhi > a.p90 THEN 'above_p90' END AS alert_first,
       f.vhi AS vhi_final, CASE WHEN f.vhi < f.p10 THEN 'below_p10' WHEN f.vhi > f.p90 THEN 'above_p90' END AS alert_final,
       alert_first IS DISTINCT FROM alert_final AS changed
FROM final f LEFT JOIN at_close a USING (region, week) WHERE f.days > 0"""

REGION_BULLETIN = _ALL + "," + _TILES + """,
latest AS (SELECT data_type, region, max(week_of_year) AS latest_week FROM allcmp WHERE vhi IS NOT NULL GROUP BY ALL),
dry AS (
    SELECT data_type, region, latest_week - week_of_year + 1 AS back,
           row_number() OVER (PARTITION BY data_type, region ORDER BY week_of_year DESC) AS nth
    FROM allcmp JOIN latest USING (data_type, region) WHERE vhi < p20
),
runs AS (SELECT data_type, region, CAST(count(*) AS INTEGER) AS dry_weeks FROM dry WHERE back = nth GROUP BY ALL)
SELECT l.data_type, l.region, coalesce(t.name, '') AS label, l.latest_week, c.vhi, """ + _class("c.vhi") + """ AS vhi_class, c.p10, c.p90,
       CASE WHEN c.vhi < c.p10 THEN 'below_p10' WHEN c.vhi > c.p90 THEN 'above_p90' END AS alert,
       coalesce(r.dry_weeks, 0) AS dry_weeks
FROM latest l JOIN allcmp c ON c.data_type = l.data_type AND c.region = l.region AND c.week_of_year = l.latest_week
LEFT JOIN runs r ON r.data_type = l.data_type AND r.region = l.region
LEFT JOIN tiles t ON t.code = l.region"""

MIRROR_AUDIT = "WITH " + _CATALOG + """,
files AS (SELECT path, max(size_bytes) AS size_bytes FROM existing_files GROUP BY path)
SELECT coalesce(m.target_path, f.path) AS path,
       CASE WHEN f.path IS NULL THEN 'missing'
            WHEN m.target_path IS NOT NULL THEN CASE WHEN f.size_bytes > 0 THEN 'present' ELSE 'empty' END
            WHEN f.path IN (SELECT target_path || '.part' FROM manifest) THEN 'partial'
            WHEN lower(f.path) IN (SELECT lower(target_path) FROM manifest) THEN 'misplaced'
            ELSE 'unlisted' END AS status,
       f.size_bytes
FROM manifest m FULL JOIN files f ON f.path = m.target_path"""

CATALOG_CRAWL_GAPS = "WITH " + _CATALOG + """,
ends AS (SELECT collection, max(page_no) AS last_page FROM catalog_pages GROUP BY collection),
expected AS (SELECT collection, unnest(range(1, last_page + 1)) AS page_no FROM ends),
problems AS (
    SELECT e.collection, CAST(e.page_no AS INTEGER) AS page_no,
           CASE WHEN NOT EXISTS (SELECT 1 FROM catalog_pages p WHERE p.collection = e.collection AND p.page_no = e.page_no) THEN 'not_fetched'
                WHEN c.page_id IS NULL THEN 'unreadable'
                WHEN coalesce(json_type(c.body, '$.features'), '') <> 'ARRAY' THEN 'no_features' END AS problem
    FROM expected e LEFT JOIN chosen c USING (collection, page_no)
)
SELECT * FROM problems WHERE problem IS NOT NULL
UNION ALL
SELECT collection, CAST(last_page + 1 AS INTEGER), 'not_fetched' FROM ends JOIN chosen c USING (collection)
WHERE c.page_no = last_page AND list_contains(json_extract_string(c.body, '$.links[*].rel'), 'next')"""

INGEST_RESTART_RESUME = INGEST_PLAN + """
AND m.target_path NOT IN (
    SELECT target_path FROM download_log WHERE run_started_at = (SELECT max(run_started_at) FROM download_log)
    GROUP BY target_path HAVING arg_max(status, log_id) = 'finished')"""

SEASON_RANKING = "WITH " + _TIMELINE + """,
weeks AS (
    SELECT data_type, region, year(date) AS year, weekofyear(date) AS week, avg(vhi) FILTER (WHERE NOT isnan(vhi)) AS w
    FROM timeline WHERE weekofyear(date) BETWEEN 20 AND 30 GROUP BY ALL
),
seasons AS (
    SELECT data_type, region, CAST(year AS INTEGER) AS year, CAST(count(w) AS INTEGER) AS n_weeks, avg(w) AS season_vhi
    FROM weeks WHERE w IS NOT NULL GROUP BY data_type, region, year
)
SELECT s.data_type, s.region, s.year, s.n_weeks, s.season_vhi,
       CAST(1 + count(*) FILTER (WHERE round(o.season_vhi, 6) < round(s.season_vhi, 6)) AS INTEGER) AS dry_rank,
       CAST(count(*) AS INTEGER) AS n_years
FROM seasons s JOIN seasons o USING (data_type, region) GROUP BY ALL"""

DROUGHT_EXTENT_BY_WEEK = "WITH " + _TIMELINE + """,
weeks AS (
    SELECT data_type, region, year(date) AS year, weekofyear(date) AS week_of_year,
           round(avg(vhi) FILTER (WHERE NOT isnan(vhi)), 6) AS w
    FROM timeline GROUP BY ALL
),
extent AS (
    SELECT data_type, CAST(year AS INTEGER) AS year, CAST(week_of_year AS INTEGER) AS week_of_year, count(*) AS n_regions,
           count(*) FILTER (WHERE w < 40) AS n_dry, count(*) FILTER (WHERE w < 20) AS n_severe, n_dry / n_regions AS dry_share
    FROM weeks WHERE w IS NOT NULL GROUP BY ALL
)
SELECT e.*, (SELECT max(o.year) FROM extent o WHERE o.data_type = e.data_type AND o.week_of_year = e.week_of_year
             AND o.year < e.year AND o.dry_share >= e.dry_share) AS last_as_dry_year
FROM extent e"""

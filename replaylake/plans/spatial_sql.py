"""DuckDB SQL equivalents of the spatial jobs."""

from replaylake.plans.common_sql import LOCATED_CTE, rounded


def _histogram_bin(normalized: str) -> str:
    return " + ".join(
        f"({edge} * 0.1::DOUBLE <= {normalized})::INT" for edge in range(1, 10)
    )


def _normalized(value: str, axis: str) -> str:
    return rounded(f"({value} - min({axis}min)) / min({axis}max - {axis}min)", 4)


_BINNED = f"""{LOCATED_CTE},
binned AS (
    SELECT *, {_histogram_bin("nx")} AS grid_x, {_histogram_bin("ny")} AS grid_y FROM located WHERE on_map
),
exposure AS (
    SELECT match_id, player_id, grid_x, grid_y, count(*) AS seconds,
        sum(greatest(delta, 0))::BIGINT AS nw_growth
    FROM binned GROUP BY ALL
)"""

SPATIAL_GROWTH = f"""
WITH {LOCATED_CTE}
SELECT match_id, player_id, least(9, floor(nx * 10))::INT AS grid_x, least(9, floor(ny * 10))::INT AS grid_y,
    count(*) AS growth_events, sum(delta)::BIGINT AS total_nw_growth,
    {rounded("100 * sum(delta) / sum(sum(delta)) OVER (PARTITION BY match_id, player_id)")}
        AS growth_share_pct,
    {rounded("avg(delta)")} AS avg_nw_growth, max(delta) AS max_nw_growth,
    {_normalized("avg(x)", "x")} AS avg_normalized_x, {_normalized("avg(y)", "y")} AS avg_normalized_y
FROM located WHERE on_map AND delta > 0 GROUP BY 1, 2, 3, 4
"""

SPATIAL_GROWTH_REPORT = f"""
SELECT match_id, player_id,
    row_number() OVER (PARTITION BY match_id, player_id ORDER BY total_nw_growth DESC, grid_y, grid_x)::INT
        AS rank,
    * EXCLUDE (match_id, player_id)
FROM ({SPATIAL_GROWTH}) QUALIFY rank <= 20
"""

SPATIAL_CONCENTRATION = f"""
SELECT match_id, player_id, count(*) AS growth_cells, list_sum(max(growth_share_pct, 5)) AS top_five_share_pct
FROM ({SPATIAL_GROWTH}) GROUP BY ALL
"""

MAP_CALIBRATION = f"""
WITH {LOCATED_CTE}
SELECT match_id, player_id, {rounded("min(x)")} AS min_x, {rounded("max(x)")} AS max_x,
    {rounded("min(y)")} AS min_y, {rounded("max(y)")} AS max_y,
    {rounded("min(nx)", 4)} AS min_normalized_x, {rounded("max(nx)", 4)} AS max_normalized_x,
    {rounded("min(ny)", 4)} AS min_normalized_y, {rounded("max(ny)", 4)} AS max_normalized_y
FROM (SELECT DISTINCT match_id, player_id FROM player_timeseries)
LEFT JOIN located USING (match_id, player_id)
GROUP BY 1, 2
"""

FARMING_REGIONS = f"""
WITH RECURSIVE {LOCATED_CTE},
cells AS (
    SELECT hero_id, least(39, floor(nx * 40))::INT AS gx, least(39, floor(ny * 40))::INT AS gy,
        sum(delta) AS growth
    FROM located WHERE on_map AND delta > 0 GROUP BY ALL
),
rich AS (
    SELECT *, sum(growth) OVER hero AS total FROM cells
    WINDOW hero AS (PARTITION BY hero_id) QUALIFY growth >= avg(growth) OVER hero
),
reached (hero_id, gx, gy, origin) AS (
    SELECT hero_id, gx, gy, gy * 40 + gx FROM rich
    UNION
    SELECT rich.hero_id, rich.gx, rich.gy, origin
    FROM reached JOIN rich
        ON rich.hero_id = reached.hero_id AND abs(rich.gx - reached.gx) + abs(rich.gy - reached.gy) = 1
)
SELECT hero_id, region_cell, count(*) AS cells, sum(growth)::BIGINT AS nw_growth,
    sum(growth) / min(total) AS growth_share
FROM rich JOIN (SELECT hero_id, gx, gy, min(origin) AS region_cell FROM reached GROUP BY ALL)
    USING (hero_id, gx, gy)
GROUP BY 1, 2
"""

HEATMAP_REPORT = rf"""
WITH {_BINNED},
stems AS (
    SELECT match_id, player_id,
        concat(match_id, '_', regexp_replace(min(player_name), '[/\\ ]', '_', 'g')) AS file_stem
    FROM gameplay GROUP BY 1, 2
),
grid AS (SELECT (cell % 10)::INT AS grid_x, (cell // 10)::INT AS grid_y FROM range(100) cells (cell))
SELECT match_id, player_id, grid_x, grid_y, file_stem, seconds AS movement_density,
    nullif(nw_growth, 0) AS networth_growth,
    CASE WHEN seconds >= 60 THEN networth_growth / seconds END AS economic_efficiency
FROM (FROM stems, grid) LEFT JOIN exposure USING (match_id, player_id, grid_x, grid_y)
"""

TOP_EFFICIENCY_CELLS = f"""
WITH {_BINNED}
SELECT match_id, player_id,
    row_number() OVER (
        PARTITION BY match_id, player_id ORDER BY nw_growth / seconds DESC, grid_y, grid_x)::INT AS rank,
    grid_x, grid_y, seconds, nw_growth, {rounded("nw_growth / seconds")} AS nw_per_second
FROM exposure WHERE seconds >= 60 QUALIFY rank <= 15
"""

SPATIAL_SUMMARY = f"""
WITH {LOCATED_CTE}
SELECT match_id, player_id, count(*) FILTER (on_map) AS gameplay_samples,
    count(*) FILTER (on_map AND delta > 0) AS positive_nw_events,
    sum(if(on_map AND delta > 0, delta, 0))::BIGINT AS positive_nw_growth,
    gameplay_samples AS movement_grid_total, positive_nw_growth AS nw_grid_total
FROM located GROUP BY 1, 2
"""

HERO_HEATMAPS = f"""
WITH {_BINNED}
SELECT hero_id, is_radiant, grid_x, grid_y, count(*) AS samples, count(DISTINCT match_id) AS games,
    count(*) / sum(count(*)) OVER (PARTITION BY hero_id, is_radiant) AS sample_share,
    sum(greatest(delta, 0))::BIGINT AS nw_growth,
    CASE WHEN samples >= 60 THEN nw_growth / samples END AS nw_per_sample
FROM binned GROUP BY 1, 2, 3, 4
"""

MOVEMENT_PROFILE = """
WITH moves AS (
    SELECT match_id, player_id, (tick - lag(tick) OVER recording) / 30 AS seconds,
        x - lag(x) OVER recording AS dx, y - lag(y) OVER recording AS dy
    FROM player_timeseries WHERE game_time_seconds >= 0
    WINDOW recording AS (PARTITION BY match_id, player_id ORDER BY sample_index)
),
measured AS (
    SELECT *, CASE WHEN seconds > 0 THEN sqrt(dx * dx + dy * dy) END AS length, length > 1000 * seconds AS jump
    FROM moves
)
SELECT match_id, player_id, count(length) AS steps, count(*) FILTER (jump) AS jumps,
    sum(if(NOT jump, length, 0)) AS distance, sum(if(length = 0, seconds, 0)) AS idle_seconds,
    distance / sum(seconds) FILTER (NOT jump) AS avg_speed
FROM measured GROUP BY 1, 2
"""

PLAYER_PROXIMITY = """
WITH kept AS (
    SELECT match_id, tick, player_id, is_radiant, x, y FROM player_timeseries
    WHERE game_time_seconds >= 0 AND x NOTNULL AND y NOTNULL AND is_radiant NOTNULL
    QUALIFY sample_index = max(sample_index) OVER (PARTITION BY match_id, player_id, tick)
),
pairs AS (
    SELECT a.match_id, a.player_id, a.tick, a.is_radiant = b.is_radiant AS allied,
        sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM kept a LEFT JOIN kept b ON a.match_id = b.match_id AND a.tick = b.tick AND a.player_id <> b.player_id
),
nearest AS (
    SELECT match_id, player_id, tick, min(distance) FILTER (allied) AS ally,
        min(distance) FILTER (NOT allied) AS enemy, min(distance) AS anyone
    FROM pairs GROUP BY ALL
)
SELECT match_id, player_id, count(*) AS ticks, count(*) FILTER (ally <= 1200) AS near_ally_ticks,
    count(*) FILTER (enemy <= 1200) AS near_enemy_ticks,
    count(*) FILTER (anyone ISNULL OR anyone > 1200) AS alone_ticks, avg(ally) AS avg_nearest_ally
FROM nearest GROUP BY ALL
"""

MAP_CONTROL_TIMELINE = """
WITH bounds AS (SELECT unnest(world_bounds) FROM map_constants),
kept AS (
    SELECT match_id, tick, game_time_seconds, is_radiant, x, y FROM player_timeseries, bounds
    WHERE game_time_seconds >= 0 AND is_radiant NOTNULL AND x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
    QUALIFY sample_index = max(sample_index) OVER (PARTITION BY match_id, player_id, tick)
),
centres AS (
    SELECT 10 * j + i AS cell, xmin + (i + 0.5) * (xmax - xmin) / 10 AS cx, ymin + (j + 0.5) * (ymax - ymin) / 10 AS cy
    FROM bounds, range(10) AS across(i), range(10) AS up(j)
),
distances AS (SELECT *, (x - cx) * (x - cx) + (y - cy) * (y - cy) AS distance FROM kept, centres),
nearest AS (
    SELECT match_id, tick, cell, floor(min(game_time_seconds) / 60)::INT AS minute,
        min(distance) FILTER (is_radiant) AS radiant, min(distance) FILTER (NOT is_radiant) AS dire
    FROM distances GROUP BY match_id, tick, cell HAVING radiant NOTNULL AND dire NOTNULL
),
cells AS (
    SELECT match_id, minute, cell, count(*) AS moments, avg((radiant < dire)::INT) AS radiant_share,
        avg((dire < radiant)::INT) AS dire_share
    FROM nearest GROUP BY ALL
)
SELECT match_id, minute, max(moments) AS moments, avg(radiant_share) AS radiant_share, avg(dire_share) AS dire_share,
    (count(*) FILTER (radiant_share > 0 AND dire_share > 0))::INT AS contested_cells
FROM cells GROUP BY match_id, minute
"""

CELL_STEPS = f"""
WITH {LOCATED_CTE},
cells AS (
    SELECT *, if(on_map, (least(9, floor(nx * 10))::INT, least(9, floor(ny * 10))::INT), NULL) AS cell
    FROM located
)
SELECT hero_id, cell, lead(cell) OVER (PARTITION BY match_id, player_id ORDER BY sample_index) FROM cells
"""

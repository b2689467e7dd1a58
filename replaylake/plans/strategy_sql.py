"""DuckDB SQL equivalents of the strategy jobs."""

from replaylake.plans.common_sql import DOCUMENTS_CTE, PARSES_CTE

_PICKS = """
picks AS (
    SELECT DISTINCT match_id, hero_id, is_radiant, is_radiant = radiant_win AS won,
        if(is_radiant, radiant_team_id, dire_team_id) AS team_id
    FROM player_match JOIN silver_match USING (match_id) WHERE won NOTNULL
)"""

_DRAFTS = f"""{DOCUMENTS_CTE},
drafts AS (
    SELECT DISTINCT match_id, (payload ->> 'radiant_win')::BOOLEAN AS radiant_win,
        (entry ->> 'is_pick')::BOOLEAN AS is_pick, (entry ->> 'hero_id')::BIGINT AS hero_id,
        (entry ->> 'team')::BIGINT AS team, (entry ->> 'order')::BIGINT AS turn
    FROM (SELECT *, unnest(json_extract(payload, '$.picks_bans[*]')) AS entry FROM first_documents)
    WHERE is_pick NOTNULL AND hero_id NOTNULL AND team NOTNULL AND turn NOTNULL
)"""

SIDE_ADVANTAGE = """
SELECT scope, league_id, count(*) AS games, count(*) FILTER (radiant_win) AS radiant_wins,
    radiant_wins / games AS radiant_win_rate, (2 * radiant_wins - games) / sqrt(games) AS z_score
FROM (
    SELECT unnest(['league', 'all']) AS scope, unnest([league_id, NULL]) AS league_id, radiant_win
    FROM silver_match WHERE radiant_win NOTNULL
)
GROUP BY 1, 2
"""

HERO_PERFORMANCE = """
SELECT hero_id, lane_role, replace(min(hero_name), 'npc_dota_hero_', '') AS hero, count(*) AS picks,
    count(*) FILTER (win) AS wins, avg(win::INT) AS win_rate, avg(kda) AS avg_kda,
    sum(net_worth) FILTER (duration_minutes > 0)
        / sum(duration_minutes) FILTER (duration_minutes > 0 AND net_worth NOTNULL) AS net_worth_per_min
FROM player_match LEFT JOIN silver_match USING (match_id) GROUP BY 1, 2
"""

HERO_MATCHUPS = f"""
WITH {_PICKS}
SELECT a.hero_id, b.hero_id AS other_hero_id, if(a.is_radiant = b.is_radiant, 'with', 'against') AS relation,
    count(*) AS games, count(*) FILTER (a.won) AS wins, wins / games AS win_rate
FROM picks a JOIN picks b ON a.match_id = b.match_id AND a.hero_id <> b.hero_id
GROUP BY 1, 2, 3
"""

TEAM_HERO_RELIANCE = f"""
WITH {_PICKS},
teams AS (
    SELECT team_id, count(*) AS team_games, count(*) FILTER (won) AS team_wins
    FROM (SELECT DISTINCT team_id, match_id, is_radiant, won FROM picks WHERE team_id <> 0) GROUP BY 1
),
played AS (SELECT team_id, hero_id, count(*) AS games_with, count(*) FILTER (won) AS wins FROM picks GROUP BY ALL)
SELECT team_id, row_number() OVER (PARTITION BY team_id ORDER BY games_with DESC, hero_id)::INT AS rank,
    hero_id, team_games, games_with, wins / games_with AS win_rate_with,
    (team_wins - wins) / nullif(team_games - games_with, 0) AS win_rate_without
FROM played JOIN teams USING (team_id) QUALIFY rank <= 5
"""

HERO_ABILITY_USAGE = f"""
WITH {PARSES_CTE},
maps AS (
    SELECT hero_id, games, unnest(['ability_uses', 'item_uses', 'damage_inflictor']) AS source,
        unnest([ability_uses, item_uses, damage_inflictor]) AS uses
    FROM (
        SELECT *, count(*) OVER (PARTITION BY hero_id) AS games
        FROM entries WHERE is_latest AND hero_id NOTNULL
    )
),
amounts AS (
    SELECT hero_id, games, source, unnest(map_keys(uses)) AS name, unnest(map_values(uses)) AS amount FROM maps
)
SELECT hero_id, source,
    row_number() OVER (PARTITION BY hero_id, source ORDER BY sum(amount) DESC, name)::INT AS rank,
    name, sum(amount)::BIGINT AS total, count(*) AS games_used, sum(amount) / games AS per_game
FROM amounts WHERE amount NOTNULL GROUP BY hero_id, games, source, name QUALIFY rank <= 5
"""

DRAFT_PATTERNS = f"""
WITH {_DRAFTS}
SELECT hero_id, count(*) FILTER (is_pick) AS picks, count(*) FILTER (NOT is_pick) AS bans,
    count(*) FILTER (is_pick AND turn = first_turn) AS first_picks,
    count(*) FILTER (is_pick AND team = 1 - radiant_win::INT) AS wins,
    count(DISTINCT match_id) / (SELECT count(DISTINCT match_id) FROM drafts) AS contest_rate,
    avg(turn) FILTER (is_pick) AS avg_pick_order
FROM (SELECT *, min(turn) FILTER (is_pick) OVER (PARTITION BY match_id) AS first_turn FROM drafts)
GROUP BY 1
"""

OBJECTIVE_CONTROL = f"""
WITH {DOCUMENTS_CTE},
takes AS (
    SELECT DISTINCT match_id, (payload ->> 'radiant_win')::BOOLEAN AS radiant_win,
        (entry ->> 'time')::BIGINT AS second, entry ->> 'type' AS objective_type,
        (entry ->> 'team')::BIGINT AS team
    FROM (SELECT *, unnest(json_extract(payload, '$.objectives[*]')) AS entry FROM first_documents)
    WHERE radiant_win NOTNULL AND second NOTNULL AND objective_type NOTNULL AND team IN (0, 1)
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, objective_type ORDER BY second, team) = 1 AS is_first
    FROM takes
)
SELECT objective_type, count(*) FILTER (is_first) AS games, count(*) AS taken,
    count(*) FILTER (is_first AND radiant_win = (team = 0)) AS first_taker_wins,
    first_taker_wins / games AS first_taker_win_rate, avg(second) FILTER (is_first) AS avg_first_second
FROM ordered GROUP BY 1
"""

REMATCH_RESPONSES = f"""
WITH {_DRAFTS},
games AS (
    SELECT match_id, [radiant_team_id, dire_team_id] AS teams, 1 - radiant_win::INT AS winner,
        lead(match_id) OVER (PARTITION BY list_sort(teams) ORDER BY match_id) AS rematch_id
    FROM silver_match SEMI JOIN drafts USING (match_id)
    WHERE radiant_team_id <> dire_team_id AND radiant_team_id <> 0 AND dire_team_id <> 0
),
choices AS (
    SELECT match_id, hero_id, is_pick, team = winner AS won, teams[team + 1] AS chooser, teams[2 - team] AS rival,
        rematch_id
    FROM drafts JOIN games USING (match_id) WHERE team IN (0, 1)
),
outcomes AS (
    SELECT threat.match_id, threat.hero_id, bool_and(answer.is_pick) AS picked
    FROM choices threat LEFT JOIN choices answer
        ON answer.match_id = threat.rematch_id AND answer.hero_id = threat.hero_id AND answer.chooser = threat.rival
    WHERE threat.is_pick AND threat.won AND threat.rematch_id NOTNULL GROUP BY 1, 2
)
SELECT hero_id, count(*) AS rematches, count(*) FILTER (NOT picked) AS banned, count(*) FILTER (picked) AS taken,
    count(*) - count(picked) AS ignored, count(picked) / count(*) AS response_rate
FROM outcomes GROUP BY 1
"""

WARD_ADVANTAGE = """
WITH sides AS (
    SELECT match_id, is_radiant, ward, sum(placed)::BIGINT AS placed
    FROM (
        SELECT *, unnest(['observer', 'sentry']) AS ward, unnest([obs_placed, sen_placed]) AS placed
        FROM player_match
    )
    GROUP BY 1, 2, 3 HAVING count(placed) = 5
)
SELECT ward, (leader.placed - other.placed - 1) // 5 * 5 + 1 AS least_lead, count(*) AS games,
    count(*) FILTER (leader.is_radiant = radiant_win) AS leader_wins, leader_wins / games AS leader_win_rate
FROM sides leader JOIN sides other USING (match_id, ward) JOIN silver_match USING (match_id)
WHERE leader.is_radiant <> other.is_radiant AND leader.placed > other.placed AND radiant_win NOTNULL
GROUP BY 1, 2
"""

UNUSUAL_LINEUPS = """
WITH picks AS (
    SELECT DISTINCT match_id, is_radiant, hero_id, lane_role FROM player_match
    WHERE is_radiant NOTNULL AND lane_role BETWEEN 1 AND 4
),
rated AS (
    SELECT own.match_id, own.is_radiant, own.hero_id, own.lane_role, count(past.hero_id) AS history,
        count(*) FILTER (past.lane_role = own.lane_role) AS in_role, (in_role + 1) / (history + 4) AS chance
    FROM picks own LEFT JOIN picks past ON past.hero_id = own.hero_id AND past.match_id < own.match_id
    GROUP BY 1, 2, 3, 4
)
SELECT match_id, is_radiant, count(*) AS picks, avg(-log2(chance)) AS surprise,
    count(*) FILTER (history > 0 AND in_role = 0) AS new_roles,
    first(hero_id ORDER BY chance, hero_id) AS oddest_hero_id,
    first(lane_role ORDER BY chance, hero_id, lane_role) AS oddest_lane_role, min(chance) AS oddest_chance
FROM rated GROUP BY match_id, is_radiant
"""

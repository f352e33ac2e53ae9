"""The survey results in plain DuckDB SQL. The tests compare each query with its statement."""

from tallymill.sources.duckdb_sql import csv_fields


def _tokens_sql(cell: str) -> str:
    return f"unnest(string_split(trim({cell}, ' '), ';'))"


def _languages_sql(cell: str) -> str:
    tokens = f"[trim(token, ' ') FOR token IN string_split(coalesce({cell}, ''), ';')]"
    return f"list_distinct([name FOR name IN {tokens} IF name NOT IN ('', 'NA')])"


def _top_50_sql(cell: str, name: str) -> str:
    return f"""
        SELECT {name}, count(*) AS count FROM (SELECT {_tokens_sql(cell)} AS {name} FROM ({CSV_RESPONSES}))
        GROUP BY ALL ORDER BY count DESC, {name} LIMIT 50"""


_LANGUAGE_SETS_CTE = f"""
    sets AS MATERIALIZED (
        SELECT row_number() OVER () AS id, country, devtype, yearscode,
               {_languages_sql("languagehaveworkedwith")} AS used, {_languages_sql("languagewanttoworkwith")} AS wanted
        FROM survey_responses),
    uses AS (SELECT id, country, unnest(used) AS language FROM sets),
    wants AS (SELECT id, unnest(wanted) AS language FROM sets)"""

CSV_RESPONSES = f"""
    SELECT f[1] AS responseid, f[2] AS country, f[3] AS devtype, f[4] AS yearscode,
           f[5] AS languagehaveworkedwith, f[6] AS languagewanttoworkwith, f[7] AS remarks
    FROM {csv_fields("survey_csv")} WHERE line_no > 1"""

TOP_USED = _top_50_sql("languagehaveworkedwith", "language_have")

TOP_WANTED = _top_50_sql("languagewanttoworkwith", "language_want")

MENTIONS = f"""
    SELECT responseid, 'have' AS question, {_tokens_sql("languagehaveworkedwith")} AS language FROM survey_responses
    UNION ALL SELECT responseid, 'want', {_tokens_sql("languagewanttoworkwith")} FROM survey_responses"""

USED_VS_WANTED = f"""
    WITH {_LANGUAGE_SETS_CTE}
    SELECT coalesce(u.language, w.language) AS language, count(u.id) AS used_by, count(w.id) AS wanted_by,
           count(u.id + w.id) AS kept_by, kept_by / nullif(used_by, 0) AS keep_share
    FROM uses u FULL JOIN wants w ON u.id = w.id AND u.language = w.language GROUP BY 1"""

USED_TOGETHER = f"""
    WITH {_LANGUAGE_SETS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY language) AS users FROM uses)
    SELECT a.language AS language_a, b.language AS language_b, count(*) AS responses,
           count(*)::double * (SELECT count(DISTINCT id) FROM uses) / (a.users * b.users) AS lift
    FROM counted a JOIN counted b ON a.id = b.id AND a.language < b.language
    GROUP BY a.language, b.language, a.users, b.users"""

SWITCH_FLOWS = f"""
    WITH {_LANGUAGE_SETS_CTE},
    drops AS (
        SELECT *, count(*) OVER (PARTITION BY language) AS leavers
        FROM uses ANTI JOIN wants USING (id, language) WHERE id IN (SELECT id FROM wants)),
    adoptions AS (FROM wants ANTI JOIN uses USING (id, language))
    SELECT d.language AS from_language, a.language AS to_language, count(*) AS responses,
           count(*) / d.leavers AS leaver_share
    FROM drops d JOIN adoptions a USING (id) GROUP BY d.language, a.language, d.leavers"""

TOP_BY_COUNTRY = f"""
    WITH {_LANGUAGE_SETS_CTE}
    SELECT country, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, language))::integer AS place,
           language, count(*) AS responses, count(*) / answering AS user_share
    FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY country) AS answering FROM uses)
    GROUP BY country, language, answering QUALIFY place <= 5"""

USAGE_BY_ROLE = f"""
    WITH {_LANGUAGE_SETS_CTE},
    people AS (
        SELECT id, nullif(devtype, 'NA') AS role,
               CASE WHEN yearscode = 'Under 1 year' THEN 0
                    WHEN regexp_full_match(yearscode, '[0-9][0-9]?') THEN yearscode::integer END AS years,
               CASE WHEN years >= 10 THEN 'senior' WHEN years >= 3 THEN 'intermediate'
                    WHEN years >= 0 THEN 'junior' END AS experience
        FROM sets),
    counted AS (
        SELECT *, count(DISTINCT id) OVER (PARTITION BY role, experience) AS answering,
               count(*) OVER (PARTITION BY language) / count(DISTINCT id) OVER () AS overall_share
        FROM uses JOIN people USING (id))
    SELECT role, experience, language, count(*) AS responses, count(*) / answering AS user_share,
           count(*) / answering / overall_share AS lift
    FROM counted GROUP BY role, experience, language, answering, overall_share"""

FREQUENT_STACKS = f"""
    WITH RECURSIVE {_LANGUAGE_SETS_CTE},
    total AS (SELECT count(DISTINCT id) AS n FROM uses),
    stacks(id, language_set, set_size, last) AS (
        (SELECT id, language, 1, language FROM uses, total
         QUALIFY 50 * count(*) OVER (PARTITION BY language) >= n)
        UNION ALL
        (SELECT s.id, s.language_set || ';' || u.language, s.set_size + 1, u.language
         FROM stacks s JOIN uses u ON s.id = u.id AND u.language > s.last, total
         QUALIFY 50 * count(*) OVER (PARTITION BY s.language_set, u.language) >= n))
    SELECT language_set, set_size, count(*) AS responses FROM stacks GROUP BY ALL"""

WAVE_COMPARISON = f"""
    WITH waves AS (
        SELECT false AS is_new, * FROM survey_responses UNION ALL SELECT true, * FROM ({CSV_RESPONSES})),
    answers AS (
        SELECT is_new, 'have' AS question, {_languages_sql("languagehaveworkedwith")} AS listed FROM waves
        UNION ALL SELECT is_new, 'want', {_languages_sql("languagewanttoworkwith")} FROM waves),
    answering AS (
        SELECT question, count(*) FILTER (NOT is_new) AS m, count(*) FILTER (is_new) AS n
        FROM answers WHERE len(listed) > 0 GROUP BY ALL),
    counts AS (
        SELECT question, language, count(*) FILTER (NOT is_new) AS old_responses,
               count(*) FILTER (is_new) AS new_responses
        FROM (SELECT is_new, question, unnest(listed) AS language FROM answers) GROUP BY ALL)
    SELECT question, language, old_responses, new_responses, old_responses / nullif(m, 0) AS old_share,
           new_responses / nullif(n, 0) AS new_share,
           (new_share - old_share) / nullif(sqrt(p * (1 - p) * (1 / nullif(m, 0) + 1 / nullif(n, 0))), 0) AS z_score
    FROM (SELECT *, (old_responses + new_responses) / (m + n) AS p FROM counts JOIN answering USING (question))"""

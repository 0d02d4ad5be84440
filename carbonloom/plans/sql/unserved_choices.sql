-- uses: facts
SELECT
    sector_name, year, country_name, count(DISTINCT selection_id) AS selections,
    max(chosen_at) AS last_chosen
FROM (SELECT *, unnest(country_names) AS country_name FROM dashboard_selections)
ANTI JOIN facts USING (sector_name, year, country_name)
WHERE sector_name IS NOT NULL AND year IS NOT NULL AND country_name IS NOT NULL
GROUP BY ALL

-- uses: serving_version
WITH splits AS (
    SELECT unnest(nodes, recursive := true)
    FROM model_trees SEMI JOIN serving_version USING (version_id)
), inputs AS (
    SELECT
        if(category IS NULL, 'num__' || feature, 'cat__' || feature || '_' || category)
            AS input_name,
        count(*) AS split_count,
        avg(gain) AS mean_gain
    FROM splits
    WHERE feature IS NOT NULL
    GROUP BY ALL
)
SELECT
    input_name,
    row_number() OVER (ORDER BY mean_gain DESC, input_name)::INT AS importance_rank,
    split_count,
    mean_gain / sum(mean_gain) OVER () AS importance
FROM inputs
QUALIFY importance_rank <= 20

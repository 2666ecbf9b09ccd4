WITH judged AS (
    SELECT rule_id, copies,
        try_cast(regexp_extract(value, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS number,
        CASE rule_kind
            WHEN 'not_null' THEN value IS NULL
            WHEN 'allowed' THEN value IS NOT NULL AND list_contains(allowed_values, value) IS NOT true
            WHEN 'prefix' THEN NOT starts_with(value, prefix_text)
            WHEN 'range' THEN isfinite(number) AND (number < bounds.min_value OR number > bounds.max_value)
            WHEN 'unique' THEN value IS NOT NULL AND copies > 1
        END AS broken
    FROM source_rules JOIN source_values USING (column_name)
), counted AS (
    SELECT rule_id, column_name, rule_kind, severity,
        column_name IN (SELECT column_name FROM source_column_profile)
            AND rule_kind IN ('not_null', 'allowed', 'prefix', 'range', 'unique')
            AND (rule_kind <> 'prefix' OR prefix_text IS NOT NULL) AS valid,
        (SELECT ifnull(sum(if(rule_kind = 'unique', 1, copies)), 0) FROM judged
            WHERE broken AND rule_id = rules.rule_id) AS found
    FROM source_rules AS rules
)
SELECT rule_id, column_name, rule_kind, if(valid, found::BIGINT, NULL) AS failures,
    CASE WHEN NOT valid THEN 'invalid' WHEN found = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'error' END
        AS status
FROM counted

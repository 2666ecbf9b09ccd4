-- Every source row with the reasons to reject it; empty text if there are none.
SELECT *, concat_ws(' | ',
        if(medalist_name IS NULL, 'medalist_name es NULL', NULL),
        if(list_contains(['gold', 'silver', 'bronze'], medal), NULL, 'medal inválido: ' || ifnull(medal, 'NULL'))
    ) AS rejection_reason
FROM medal_source

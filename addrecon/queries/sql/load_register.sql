-- The rows, nulls and emptied text of every column of the register.
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       counts[3] AS emptied_count
FROM (
    SELECT 'reg_property' AS table_name, *
    FROM (SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, '')), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL))]
          FROM reg_property) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'reg_address' AS table_name, *
    FROM (SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, '')), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL))]
          FROM reg_address) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'reg_suburb' AS table_name, *
    FROM (SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, '')), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL))]
          FROM reg_suburb) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'reg_code' AS table_name, *
    FROM (SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, '')), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL))]
          FROM reg_code) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'reg_lot' AS table_name, *
    FROM (SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, '')), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL))]
          FROM reg_lot) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'reg_property_lot' AS table_name, *
    FROM (SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, '')), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL))]
          FROM reg_property_lot) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'reg_responsibility' AS table_name, *
    FROM (SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, '')), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL))]
          FROM reg_responsibility) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'reg_change' AS table_name, *
    FROM (SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, '')), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL))]
          FROM reg_change) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'reg_change_event' AS table_name, *
    FROM (SELECT [count(*), count(nullif(COLUMNS(*)::VARCHAR, '')), count(if(COLUMNS(*)::VARCHAR = '', 1, NULL))]
          FROM reg_change_event) UNPIVOT (counts FOR column_name IN (*)))

-- The null and dangling values of each foreign key.
SELECT 'reg_property' AS table_name, 'address_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_values
FROM (SELECT address_id AS id,
             id NOT IN (SELECT address_id FROM reg_address) AS lost
      FROM reg_property)
UNION ALL
SELECT 'reg_address' AS table_name, 'suburb_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_values
FROM (SELECT suburb_id AS id,
             id NOT IN (SELECT suburb_id FROM reg_suburb) AS lost
      FROM reg_address)
UNION ALL
SELECT 'reg_property_lot' AS table_name, 'property_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_values
FROM (SELECT property_id AS id,
             id NOT IN (SELECT property_id FROM reg_property) AS lost
      FROM reg_property_lot)
UNION ALL
SELECT 'reg_property_lot' AS table_name, 'lot_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_values
FROM (SELECT lot_id AS id,
             id NOT IN (SELECT lot_id FROM reg_lot) AS lost
      FROM reg_property_lot)
UNION ALL
SELECT 'reg_responsibility' AS table_name, 'property_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_values
FROM (SELECT property_id AS id,
             id NOT IN (SELECT property_id FROM reg_property) AS lost
      FROM reg_responsibility)
UNION ALL
SELECT 'reg_responsibility' AS table_name, 'agency_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_values
FROM (SELECT agency_id AS id,
             id NOT IN (SELECT code_id FROM reg_code WHERE kind = 'agency') AS lost
      FROM reg_responsibility)
UNION ALL
SELECT 'reg_change' AS table_name, 'responsibility_change_event_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_values
FROM (SELECT responsibility_change_event_id AS id,
             id NOT IN (SELECT responsibility_change_event_id FROM reg_change_event) AS lost
      FROM reg_change)
UNION ALL
SELECT 'reg_change' AS table_name, 'from_responsibility_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_values
FROM (SELECT from_responsibility_id AS id,
             id NOT IN (SELECT responsibility_id FROM reg_responsibility) AS lost
      FROM reg_change)
UNION ALL
SELECT 'reg_change' AS table_name, 'to_responsibility_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_values
FROM (SELECT to_responsibility_id AS id,
             id NOT IN (SELECT responsibility_id FROM reg_responsibility) AS lost
      FROM reg_change)
UNION ALL
SELECT 'reg_change_event' AS table_name, 'responsibility_change_type_id' AS column_name,
       count(*) AS row_count, count(*) - count(id) AS null_rows,
       count(id) FILTER (lost) AS dangling_rows, count(DISTINCT id) FILTER (lost) AS dangling_values
FROM (SELECT responsibility_change_type_id AS id,
             id NOT IN (SELECT code_id FROM reg_code WHERE kind = 'change_type') AS lost
      FROM reg_change_event)

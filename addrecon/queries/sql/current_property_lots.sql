-- Every current link to a current lot, repeats included.
-- uses: keyed_lots
SELECT link.property_id, lot.* EXCLUDE (end_date)
FROM reg_property_lot link JOIN keyed_lots lot ON lot.lot_id = link.lot_id
WHERE link.end_date IS NULL AND lot.end_date IS NULL

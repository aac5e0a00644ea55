-- Every lot with its key.
SELECT *, concat(plan_type, '/', lot_no, '/', section_no, '/', plan_no) AS ptlotsecpn
FROM reg_lot

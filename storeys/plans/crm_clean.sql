-- Sales extract without title or code-less rows; premise number after the label's first '-'.
SELECT DISTINCT crm_id, construction_object_id, code,
       CASE WHEN strpos(label, '-') > 0 AND length(substr(label, strpos(label, '-') + 1)) > 0
            THEN substr(label, strpos(label, '-') + 1) END AS premise_no,
       kind, section_no, floor, lot_index, rooms, total_area, indoor_area, balcony_area, loggia_area,
       terrace_area, sales_type, flat_type
FROM crm_lots
WHERE code IS NOT NULL AND trim(code) <> ''

-- uses: premise_parts, sellable
SELECT construction_object_id, stage, "set", lot_no,
       min(area) AS area, min(full_area) AS full_area, min(indoor_area) AS indoor_area,
       min(summer_area) AS summer_area, min(living_area) AS living_area, min(weighted_area) AS weighted_area,
       min(floor) AS floor, min(section_no) AS section_no, min(lot_index) AS lot_index,
       min(rooms) AS rooms, min(sales_rooms) AS sales_rooms, count(*) AS parts
FROM sellable
WHERE lot_no IS NOT NULL
GROUP BY construction_object_id, stage, "set", lot_no

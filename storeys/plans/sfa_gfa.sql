-- uses: premise_parts, sellable
WITH sc AS (SELECT DISTINCT construction_object_id, stage FROM premise_parts),
s AS (
  SELECT construction_object_id, stage,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" IN ('flat', 'retail', 'pantry') AND section IS NOT NULL AND NOT contains(lower(section), 'паркинг')), 0) AS house_sfa,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE "set" = 'parking' OR ("set" = 'pantry' AND contains(lower(section), 'паркинг'))), 0) AS parking_sfa
  FROM sellable GROUP BY ALL
), p AS (
  SELECT construction_object_id, stage,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE kind IN ('МОП', 'Технические помещения') AND section IS NOT NULL AND NOT contains(lower(section), 'паркинг')), 0) AS house_service,
    coalesce(sum(CAST(area AS DOUBLE)) FILTER (WHERE kind IN ('МОП', 'Технические помещения') AND contains(lower(section), 'паркинг')), 0) AS parking_gfa
  FROM premise_parts GROUP BY ALL
), j AS (
  SELECT sc.construction_object_id, sc.stage,
         coalesce(s.house_sfa, 0) AS house_sfa, coalesce(s.parking_sfa, 0) AS parking_sfa,
         coalesce(p.house_service, 0) AS house_service, coalesce(p.parking_gfa, 0) AS parking_gfa
  FROM sc
  LEFT JOIN s ON s.construction_object_id = sc.construction_object_id AND s.stage = sc.stage
  LEFT JOIN p ON p.construction_object_id = sc.construction_object_id AND p.stage = sc.stage
)
SELECT construction_object_id, stage, 'house_sfa' AS item, CAST(house_sfa AS DOUBLE) AS area FROM j
UNION ALL SELECT construction_object_id, stage, 'parking_sfa', CAST(parking_sfa AS DOUBLE) FROM j
UNION ALL SELECT construction_object_id, stage, 'house_gfa', CAST(house_sfa + house_service AS DOUBLE) FROM j
UNION ALL SELECT construction_object_id, stage, 'parking_gfa', CAST(parking_gfa AS DOUBLE) FROM j

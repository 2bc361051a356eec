-- uses: premise_parts, equipment
WITH lifts AS (
  SELECT construction_object_id, stage, 'Вертикальный транспорт' AS name, section_no, max(floor) AS floor,
         'Лифт' AS system
  FROM premise_parts
  WHERE destination = 'МОП' AND sales_type IS DISTINCT FROM 'МОП'
    AND contains(lower(name), 'лестничная') AND section_no IS NOT NULL
  GROUP BY construction_object_id, stage, section_no
), rows_ AS (
  SELECT construction_object_id, stage, name, section_no, floor, system FROM equipment
  UNION ALL
  SELECT construction_object_id, stage, name, section_no, floor, system FROM lifts
), eq AS (
  SELECT *, CASE WHEN system = 'Лифт' THEN (CASE WHEN floor < 15 THEN 'Лифт, 2 шт.' ELSE 'Лифт, 4 шт.' END)
                 ELSE system END AS equipment
  FROM rows_
)
SELECT construction_object_id, stage,
       CASE WHEN section_no IS NULL THEN NULL
            ELSE (CASE WHEN contains(equipment, 'электро') THEN 'Подземная часть, '
                       WHEN system = 'Лифт' THEN ''
                       WHEN equipment = '' THEN 'Подземная и надземная части, '
                       ELSE '' END) || 'Секция ' || CAST(section_no AS VARCHAR) END AS location,
       equipment, name, section_no, floor
FROM eq

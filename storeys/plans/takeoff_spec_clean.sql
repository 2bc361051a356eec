-- Complete spec rows with trimmed class and split, trimmed lists.
SELECT DISTINCT trim(element_class) AS element_class,
       list_filter(list_transform(string_split(measures, ';'), lambda x: trim(x)), lambda x: x <> '') AS measures,
       list_filter(list_transform(string_split(group_keys, ','), lambda x: trim(x)), lambda x: x <> '') AS group_keys
FROM takeoff_spec
WHERE element_class IS NOT NULL AND trim(element_class) <> ''
  AND measures IS NOT NULL AND trim(measures) <> ''
  AND group_keys IS NOT NULL AND trim(group_keys) <> ''

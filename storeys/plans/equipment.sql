-- uses: premise_parts
-- Technical rooms with their building system by the ordered name rules.
SELECT *, CASE
    WHEN contains(name, 'Вент') THEN 'Сети вентиляции'
    WHEN contains(name, 'ИТП') THEN 'Сети теплоснабжения'
    WHEN contains(name, 'усор') THEN 'Промежуточный пункт для вывоза мусора'
    WHEN contains(name, 'асос') THEN 'Система холодного хозяйственно-питьевого водоснабжения'
    WHEN contains(name, 'Помещение СС') THEN 'Сети связи'
    WHEN contains(name, 'Помещение ТП') THEN 'Сети теплоснабжения'
    WHEN contains(name, 'Помещение трансформаторов') THEN 'Сети электроснабжения'
    WHEN contains(name, 'Электрощитовая') THEN 'Сети электроснабжения'
    WHEN contains(name, 'Вертикальный транспорт') THEN 'Лифт'
    ELSE '' END AS system
FROM premise_parts WHERE destination = 'Техническое'

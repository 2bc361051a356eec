"""Domain vocabulary: parameter titles, stored values and rule tables.

Every text the reports match on lives here, so a team whose models use other
titles or labels edits this module instead of the report code.  Titles and
values are the Russian texts stored in the models.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Premises: parameter titles of the 'premise' family and the wide-table column
# each becomes, in output order, with the column's type.
# ---------------------------------------------------------------------------
PREMISE_FAMILY = "premise"

PREMISE_COLUMNS = [
    ("name", "Имя", "string"),
    ("destination", "Назначение", "string"),
    ("kind", "Вид помещения", "string"),
    ("category", "Категория", "string"),
    ("lot_no", "Номер квартиры", "string"),
    ("lot_part_no", "Номер помещения квартиры", "string"),
    ("premise_no", "Номер помещения", "string"),
    ("section", "Номер секции", "string"),
    ("section_no", "Секция число", "int"),
    ("floor", "Этаж", "int"),
    ("lot_index", "Индекс квартиры", "int"),
    ("position", "Позиция", "int"),
    ("flat_type", "Тип квартиры", "string"),
    ("sales_type", "Тип квартиры для продаж", "string"),
    ("rooms", "Количество комнат", "int"),
    ("sales_rooms", "Количество комнат для продаж", "int"),
    ("area", "Площадь помещения", "double"),
    ("full_area", "Площадь квартиры без коэффициентов", "double"),
    ("indoor_area", "Площадь без летних помещений", "double"),
    ("summer_area", "Площадь летних", "double"),
    ("living_area", "Площадь квартиры жилая", "double"),
    ("weighted_area", "Площадь квартиры общая", "double"),
    ("balcony_area", "Площадь балкона", "double"),
    ("terrace_area", "Площадь террасы", "double"),
    ("warm_loggia_area", "Площадь теплой лоджии", "double"),
    ("cold_loggia_area", "Площадь холодной лоджии", "double"),
    ("premise_to", "Номер помещения To", "string"),
    ("premise_from", "Номер помещения From", "string"),
    ("part_to", "Номер части помещения To", "string"),
    ("part_from", "Номер части помещения From", "string"),
    ("side", "Сторона света", "string"),
]

# Outdoor-space flags of a part ("1" when present).
OUTDOOR_FLAGS = ["Терраса на кровле", "Терраса на земле", "Балкон",
                 "Лоджия (холодная)", "Лоджия (теплая)"]

# Special features of a flat ("1" when present).
FEATURE_FLAGS = ["Терраса на кровле", "Терраса на земле", "Дуплекс", "Антресоль",
                 "С цокольным этажом", "Второй свет", "Отдельный вход", "Пентхаус",
                 "Свободная планировка", "Летняя кухня на крыше"]

# All flag titles collected into the parts table's ``flags`` array, sorted by
# code point (the order Spark and SQL engines sort strings in).
FLAG_TITLES = sorted(set(OUTDOOR_FLAGS) | set(FEATURE_FLAGS))

# Names of summer (outdoor) rooms.
SUMMER_ROOM_NAMES = ["Балкон", "Лоджия", "Лоджия (холодная)", "Терраса на земле", "Терраса"]

# Destinations (Назначение).
DEST_FLAT = "Жилье"
DEST_RETAIL = "Ритейл"
DEST_PANTRY = "Кладовки"
DEST_PARKING = "Паркинг"
DEST_COMMON = "МОП"
DEST_TECHNICAL = "Техническое"
DEST_GROSS = "ГНС"
DEST_WINDOW = "Окно"
DEST_CURTAIN_WALL = "Витраж"

# Kinds (Вид помещения).
KIND_STALL = "Машино-место"
KIND_COMMON = "МОП"
KIND_TECHNICAL = "Технические помещения"
KIND_MANAGEMENT = "Управляющая компания"

# Sales type that marks a common-use part, never sold.
SALES_TYPE_COMMON = "МОП"

# Sellable sets, in report order: set name and its destination.  The parking
# set is selected by kind (KIND_STALL) instead of destination.
SETS = ["flat", "retail", "pantry", "parking"]
SET_DESTINATIONS = {"flat": DEST_FLAT, "retail": DEST_RETAIL, "pantry": DEST_PANTRY}

# Section titles containing this word, in any case, are parking sections.
PARKING_WORD = "паркинг"

# Room names of driveways inside parkings.
DRIVEWAY_NAMES = ["Автостоянка", "Рампа", "Въездная-выездная полоса"]

# Common-room register: the parking hall name and the text it is given.
PARKING_HALL = "Автостоянка"
PARKING_HALL_REGISTER = "Автостоянка (с учетом мм)"
REGISTER_PURPOSE = "Общественное"
SECTION_PREFIX = "Секция "

# Building-system rules for technical rooms: the first rule whose text occurs
# in the room name (case-sensitive) gives the system.
EQUIPMENT_RULES = [
    ("Вент", "Сети вентиляции"),
    ("ИТП", "Сети теплоснабжения"),
    ("усор", "Промежуточный пункт для вывоза мусора"),
    ("асос", "Система холодного хозяйственно-питьевого водоснабжения"),
    ("Помещение СС", "Сети связи"),
    ("Помещение ТП", "Сети теплоснабжения"),
    ("Помещение трансформаторов", "Сети электроснабжения"),
    ("Электрощитовая", "Сети электроснабжения"),
    ("Вертикальный транспорт", "Лифт"),
]
SYSTEM_LIFT = "Лифт"
LIFT_ROOM_NAME = "Вертикальный транспорт"
STAIRWELL_WORD = "лестничная"
# Lifts per section by height: fewer than this many floors -> the low count.
LIFT_FLOOR_THRESHOLD = 15
LIFT_LOW = "Лифт, 2 шт."
LIFT_HIGH = "Лифт, 4 шт."
# Location prefixes of the technical register.
PREFIX_UNDERGROUND = "Подземная часть, "
PREFIX_ALL_LEVELS = "Подземная и надземная части, "
POWER_WORD = "электро"

# Sales (CRM) kinds by model destination.
CRM_KINDS = {DEST_FLAT: "Квартира", DEST_PANTRY: "Кладовая",
             DEST_PARKING: "Паркинг", DEST_RETAIL: "Офис"}

# Object summary lines.
TERRACE_WORD = "Терраса"

# Budget inputs: exact names and name fragments.
TERRACE = "Терраса"
GROUND_TERRACE = "Терраса на земле"
BALCONY_WORD = "Балкон"
LOGGIA_WORD = "Лоджия"
CATEGORY_PARKING = "Паркинг"
PARKING_HALL_WORD = "Автостоянк"
BUDGET_FLOOR = 3

# Section indicators.
BICYCLE_WORD = "велосипедная"

# ---------------------------------------------------------------------------
# Volumes: parameter families and titles of structural elements.
# ---------------------------------------------------------------------------
# Families in precedence order: the first non-null value wins.
VOLUME_FAMILIES = ["recognition", "standard", "calculation", "location"]
ELEMENT_CLASS_TITLE = "Имя СК"
LOCATION_FAMILY = "location"
SECTION_TITLE = "Секция"
FLOOR_TITLE = "Этаж"

# Marker for a missing text in reports.
MISSING = "Не заполнено"
# Measure that counts elements instead of summing a parameter.
COUNT_MEASURE = "Количество"

# Model types and the archive policy of each: premise models count while not
# archived (false or null); volumes models only while the flag is unset.
MODEL_PREMISE = "premise"
MODEL_VOLUMES = "volumes"

# Pattern of a plain decimal number: optional minus, digits, optional dot and
# digits.  Decimal commas, units and exponents do not qualify.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Normalised floor: 'Этаж', one Unicode white-space character, an optional
# minus and digits, kept as written.
FLOOR_PATTERN = r"Этаж\p{IsWhite_Space}-?[0-9]+"

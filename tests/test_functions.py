"""Column expressions and small operator cases on rows built here, odd ones included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from storeys import vocabulary as V
from storeys.functions import (
    clean_text,
    contains_ci,
    first_rule,
    floor_title,
    parse_int,
    parse_number,
    round2,
    split_trimmed,
)
from storeys.operators.crm import crm_lot_view
from storeys.operators.premise_reports import window_orientation
from storeys.operators.volumes import floor_deviations


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_numbers_need_the_plain_form(spark):
    values = ["1.5", "-2", "1,5", "1d", "1e3", " 3", "", "1.10", "2.00", "abc", None, "99999999999"]
    df = one_column(spark, values).select(parse_number("v").alias("n"), parse_int("v").alias("i"))
    got = [(r.n, r.i) for r in df.collect()]
    assert got == [(1.5, None), (-2.0, -2), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (1.1, None), (2.0, 2), (None, None), (None, None), (99999999999.0, None)]


def test_clean_text_trims_and_nulls_empty(spark):
    df = one_column(spark, ["  Жилье ", "", "   ", None, "МОП"]).select(clean_text("v").alias("t"))
    assert [r.t for r in df.collect()] == ["Жилье", None, None, None, "МОП"]


def test_round_half_even_on_the_binary_value(spark):
    values = [0.125, 1.015, 2.675, 34.0, -0.125, 60.004999999999995]
    df = one_column(spark, values, "double").select(round2("v").alias("r"))
    # numpy rounds the same way: scale, round half to even, unscale.
    assert [r.r for r in df.collect()] == [float(np.round(v, 2)) for v in values]
    assert [r.r for r in df.collect()][:3] == [0.12, 1.01, 2.68]


def test_floor_titles(spark):
    labels = ["Этаж 02 (отм. +3.300)", "Этаж -01 (отм. -3.600)", "этаж 03", "Кровля", None,
              "Этаж  04", "Секция 1, Этаж 05, Этаж 06"]
    df = one_column(spark, labels).select(floor_title("v").alias("f"))
    assert [r.f for r in df.collect()] == ["Этаж 02", "Этаж -01", None, None, None, None, "Этаж 05"]


def test_case_insensitive_contains_folds_cyrillic(spark):
    df = one_column(spark, ["ПАРКИНГ", "Паркинг -1", "Секция 2", None])
    got = [r.p for r in df.select(contains_ci("v", V.PARKING_WORD).alias("p")).collect()]
    assert got == [True, True, False, None]


def test_split_trimmed_keeps_order_and_repeats(spark):
    df = one_column(spark, ["Объем; Площадь;;Объем ", " ; ", "Количество"])
    got = [r.m for r in df.select(split_trimmed("v", ";").alias("m")).collect()]
    assert got == [["Объем", "Площадь", "Объем"], [], ["Количество"]]


def test_first_rule_wins(spark):
    rules = V.EQUIPMENT_RULES
    df = one_column(spark, ["Венткамера ИТП", "Помещение ТП", "Мусорокамера", "Склад", None])
    got = [r.s for r in df.select(first_rule(F.col("v"), rules, "").alias("s")).collect()]
    assert got == ["Сети вентиляции", "Сети теплоснабжения", "Промежуточный пункт для вывоза мусора", "", ""]


WINDOW_SCHEMA = ("construction_object_id string, stage string, model_version_element_id string, "
                 "destination string, premise_to string, part_to string, premise_from string, "
                 "part_from string, side string")


def test_window_orientation_with_fallback(spark):
    rows = [
        ("o", "s", "w1", "Окно", "Ж1.2.1", "Ж1.2.1.1", "Ж1.2.1", "Ж1.2.1.1", "С, СВ"),
        ("o", "s", "w2", "Окно", "Ж1.2.1", "Ж1.2.1.2", "Ж1.2.1", "Ж1.2.1.2", "С,,С"),
        ("o", "s", "w3", "Окно", "Ж1.2.2", "Ж1.2.2.1", None, None, "Ю"),
        ("o", "s", "w4", "Окно", "Ж1.2.3", "Ж1.2.3.1", "Ж1.2.3", "Ж1.2.3.1", None),
        ("o", "s", "w5", "Витраж", "Ж1.2.1", "Ж1.2.1.1", "Ж1.2.1", "Ж1.2.1.1", "З"),
    ]
    parts = spark.createDataFrame(rows, WINDOW_SCHEMA)
    plain = {r.premise_no: (r.sides, r.distinct_sides, r.side_count)
             for r in window_orientation(parts).collect()}
    assert plain == {"Ж1.2.1": ("С,С,С,СВ", "С,СВ", 2), "Ж1.2.3": ("", "", 0)}
    with_to = {r.premise_no for r in window_orientation(parts, fallback=True).collect()}
    assert with_to == {"Ж1.2.1", "Ж1.2.2", "Ж1.2.3"}


def test_zero_norm_gives_null_deviation(spark):
    totals = spark.createDataFrame(
        [("Стены", "Объем", "o1", "A", "s", "М", "Секция 1", "Этаж 01", "Т", 0.0),
         ("Стены", "Объем", "o2", "B", "s", "М", "Секция 1", "Этаж 01", "Т", 0.0),
         ("Плиты", "Объем", "o1", "A", "s", "М", "Секция 1", "Этаж 01", "Т", 5.0)],
        "element_class string, measure string, construction_object_id string, object_name string, "
        "stage string, morphotype string, section string, floor string, floor_type string, total double")
    got = {(r.element_class, r.construction_object_id): r.deviation_pct for r in floor_deviations(totals).collect()}
    assert got == {("Стены", "o1"): None, ("Стены", "o2"): None, ("Плиты", "o1"): 0.0}


def test_lot_floor_token(spark):
    schema = ("construction_object_id string, stage string, model_version_element_id string, premise_no string, "
              "lot_no string, destination string, kind string, sales_type string, section_no int, rooms int, "
              "position int, lot_index int, area double, full_area double, indoor_area double, "
              "balcony_area double, terrace_area double, warm_loggia_area double, cold_loggia_area double, "
              "flat_type string")
    rows = [
        ("o", "s", "e1", "Ж1.2.1", "Ж1.2.1", "Жилье", "Квартира", None, 1, 1, None, 1, 30.0, 34.0, 30.0,
         4.0, None, None, 2.0, "1К"),
        ("o", "s", "e2", "Ж12", "Ж12", "Жилье", "Квартира", None, 1, 1, None, 2, 30.0, 30.0, None,
         None, None, 1.5, None, "1К"),
        ("o", "s", "e3", "П1.-1.7", "П1.-1.7", "Паркинг", "Машино-место", None, 1, None, 7, 9, 13.0, None,
         None, None, None, None, None, None),
    ]
    view = {r.premise_no: r for r in crm_lot_view(spark.createDataFrame(rows, schema)).collect()}
    assert (view["Ж1.2.1"].floor, view["Ж1.2.1"].loggia_area, view["Ж1.2.1"].kind) == (2, 2.0, "Квартира")
    assert (view["Ж12"].floor, view["Ж12"].loggia_area) == (None, 1.5)
    assert (view["П1.-1.7"].floor, view["П1.-1.7"].lot_index, view["П1.-1.7"].total_area) == (-1, 7, 13.0)


def test_null_profile_of_an_empty_table_lists_columns(spark):
    from storeys.operators.quality import null_profile
    empty = spark.createDataFrame([], "section string, floor string, attrs map<string,string>")
    assert sorted(tuple(r) for r in null_profile(empty).collect()) == [("floor", 0, 0), ("section", 0, 0)]
    one = spark.createDataFrame([("С1", None, {"Объем": "1"}), (None, None, {})],
                                "section string, floor string, attrs map<string,string>")
    assert sorted(tuple(r) for r in null_profile(one).collect()) == [
        ("attrs.Объем", 1, 2), ("floor", 2, 2), ("section", 1, 2)]

"""Department name matching on made-up names."""

from __future__ import annotations

from hirelake.plans.matching import match_department_names


def test_names_match_despite_case_accents_and_spelling(spark):
    departments = spark.createDataFrame(
        [(1, "Sales"), (2, "Research & Développement"), (3, "Customer Success"), (4, None)], "id bigint, department string")
    incoming = spark.createDataFrame(
        [("f", "SALES "), ("f", "research et developpement"), ("f", "Custmer Success"), ("f", "Ventas"), ("f", None)],
        "source string, name string")
    got = {r.incoming_name: (r.department_id, r.method, r.matched)
           for r in match_department_names(incoming, departments).collect()}
    assert got["SALES "] == (1, "exact", True)
    assert got["Custmer Success"][0] == 3 and got["Custmer Success"][2]
    assert got["research et developpement"][0] == 2
    assert got["Ventas"][:2] == (1, "exact")
    assert None not in got


def test_glossary_bridges_languages(spark):
    departments = spark.createDataFrame(
        [(1, "Research and Development"), (2, "Customer Success"), (3, "Public Relations")],
        "id bigint, department string")
    incoming = spark.createDataFrame(
        [("f", "Recherche & Développement"), ("f", "Öffentlichkeitsarbeit"), ("f", "Investigación y Desarrollo")],
        "source string, name string")
    got = {r.incoming_name: (r.department_id, r.matched) for r in match_department_names(incoming, departments).collect()}
    assert got == {"Recherche & Développement": (1, True), "Öffentlichkeitsarbeit": (3, True),
                   "Investigación y Desarrollo": (1, True)}


def test_names_in_other_scripts_match_only_their_equals(spark):
    departments = spark.createDataFrame([(1, "Бухгалтерия"), (2, "法務部"), (3, "...")], "id bigint, department string")
    incoming = spark.createDataFrame([("f", "Продажи"), ("f", "法務部"), ("f", "---")], "source string, name string")
    got = {r.incoming_name: (r.department_id, r.matched) for r in match_department_names(incoming, departments).collect()}
    assert got["法務部"] == (2, True)
    assert not got["Продажи"][1] and got["---"] == (None, False)


def test_one_wrong_letter_matches_and_more_do_not(spark):
    departments = spark.createDataFrame([(5, "Logistics"), (2, "logistics "), (3, "IT"), (4, "Straße " * 50)],
                                        "id bigint, department string")
    names = {"Logistcs": 2, "Logisticss": 2, "Logistixs": 2, "Logisitcs": 2, "Lgistcs North": None, "Logistics Manager": None,
             "HT": None, "it": 3, "STRASSE " * 50: 4, "": None}
    incoming = spark.createDataFrame([("f", name) for name in names], "source string, name string")
    assert {r.incoming_name: r.department_id for r in match_department_names(incoming, departments).collect()} == names

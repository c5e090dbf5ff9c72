from claimloom.plans.diagnoses import clean_codes
from claimloom.quality.codes import code_repair_candidates
from tests.builders import (
    make_df,
    sort_nulls_first,
    collect_sorted,
    success,
    write_sources,
)

# Synthetic test data: repair mappings, and malformed code lists with their expected codes.
REPAIRS = {
    "Q11X40.7": "Q11,X40.7",
    "Q11R05X40": "Q11,R05,X40",
    "X05.6Z09.8": "X05.6Z09.8",
    "Q14.900": "Q14. 9",
    "X40.7": "Y11",
}
CODE_LIST_CASES = {
    None: [],
    "": [None],
    "nan": [None],
    "NAN": [None],
    "A9": [None],
    "high fever & cough": [None, None],
    "q11.9": ["Q119"],
    ".Q11": ["Q11"],
    "Q11..": ["Q11"],
    "\tQ11/\\ ": ["Q11"],
    '"Q11"': ["Q11"],
    "['Q11', 'X40.']": ["Q11", "X40"],
    "Q1n'an1": ["Q11"],
    "Q11&X40": ["Q11", "X40"],
    "Q11 & X40": ["Q11", None, None, "X40"],
    "Q11&FEVER": ["Q11", None],
    "Q11 COMMONCOLDS1": ["Q11", None],
    "A09 X40,nan": ["A09", "X40", None],
    "Q11,Q11": ["Q11", "Q11"],
    "q11x40.7.": ["Q11", "X407"],
    "Q11R05X40": ["Q11", "R05", "X40"],
    "X05.6Z09.8": [None],
    "X52.9.9": ["X5299"],
    "Q14.900": ["Q14 9"],
    "é😀q1": ["É😀Q1"],
    "pregnancy1": [None],
}


def make_cleaned_codes_df(spark):
    raw_df = make_df(
        spark, "typed string, icdx string", [(raw, raw) for raw in CODE_LIST_CASES]
    )
    return clean_codes(
        raw_df, make_df(spark, "raw_token string, repaired string", REPAIRS.items())
    )


def test_cleaning_rules(spark):
    expected = [(raw, code) for raw, codes in CODE_LIST_CASES.items() for code in codes]
    assert collect_sorted(make_cleaned_codes_df(spark)) == sort_nulls_first(expected)


def test_cleaning_does_not_shuffle(spark, capsys):
    make_cleaned_codes_df(spark).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_repair_candidates_include_only_unmapped_concatenated_codes(spark, tmp_path):
    code_lists = [
        "Q11.2X40",
        "q11.2x40 A00-B11;C2",
        "A00.B11,A00/B11",
        "Q11X40",
        "Q11",
        "A00--B11",
    ]
    source_dir = write_sources(
        tmp_path,
        discharge=[success(1, icdx=raw) for raw in code_lists],
        code_repair=[{"raw_token": "Q11X40", "repaired": "Q11,X40"}],
    )
    assert collect_sorted(code_repair_candidates(spark, source_dir)) == [
        ("A00.B11", "A00,B11", 1),
        ("A00/B11", "A00,B11", 1),
        ("Q11.2X40", "Q11.2,X40", 2),
    ]

"""Phone lists, skills and names. The numbers and names are made up for the tests."""

import pytest

from crewledger.functions import people
from crewledger.functions.basic import split_literal
from tests.support import evaluate_expression


@pytest.mark.parametrize("delimiter", ["|", ".", "\\", "||", " "])
def test_split_uses_literal_delimiter_and_keeps_empty_tokens(spark, subject, delimiter):
    token_lists = (["a", "b"], ["a", "b", ""], ["", "a"], ["a", "", "a"], [""])
    expected = {delimiter.join(tokens): tokens for tokens in token_lists} | {None: None}
    assert (
        evaluate_expression(spark, expected, split_literal(subject, delimiter))
        == expected
    )


def test_phone_digits_strips_formatting_and_keeps_leading_zeros(spark, subject):
    expected = {"+999 (001) 44": "99900144", "0042": "0042", "ask": "", "４２": ""}
    assert (
        evaluate_expression(spark, expected, people.phone_digits(subject)) == expected
    )


def test_normalize_skills_trims_lowercases_deduplicates_and_sorts(spark, subject):
    expected = {" SQL |sql||café|cafe| ": ["cafe", "café", "sql"], "": [], None: None}
    assert (
        evaluate_expression(
            spark, expected, people.normalize_skills(split_literal(subject, "|"))
        )
        == expected
    )


def test_normalize_name_ignores_case_accents_punctuation_and_word_order(spark, subject):
    spellings = ("Zoë O'Neil", " ONEIL,  Zoë ", '"zoe" oneil')
    actual = evaluate_expression(spark, spellings, people.normalize_name(subject))
    assert set(actual.values()) == {"oneil zoe"}

"""Corpus operators on broken or unusual input. All pages, calls and personal data are made up for the tests."""

import json
import re
import time

import pytest

from starmart.llm.pseudonyms import _account_check, replace_values
from starmart.llm.tool_calls import _checked
from starmart.llm.warc import read_page


@pytest.mark.parametrize("page", ["<a " * 350_000, "<a href='" * 120_000, "<!-- " * 200_000, "<p>x" * 250_000, "<a href=x>" * 100_000, "<script>" * 120_000, "<" * 1_000_000, "</a" * 300_000])
def test_broken_pages_take_seconds(page):
    start = time.monotonic()
    read_page(page)
    assert time.monotonic() - start < 10


def test_pages_are_read_as_browsers_do():
    page = '<TITLE>A &amp;\n B</TITLE><p title="a > b">One<br>two <b>th</b>ree<svg><title>no</title></svg><a data-href="/no" HREF=\'/x?a&amp;b\'>L</a> 1 < 2 <!-- <p> -->end<script>if (a<b) x("</p>")</script >!'
    assert read_page(page) == ("A & B\nOne\ntwo three L 1 < 2 end !".replace("three L", "threeL").replace("end !", "end!"), "A & B", ["/x?a&b"])
    assert read_page("seen<!-- never ends <p>hidden") == ("seen", None, []) and read_page("seen<p never ends") == ("seen", None, [])


@pytest.mark.parametrize("arguments,fault", [
    ("[" * 100_000 + "]" * 100_000, "$: nested too deeply"), ('"\\ud800"', "$: not JSON"), ("NaN", "$: not JSON"), ("1e999", "$: not JSON"), (None, "$: not JSON")])
def test_odd_arguments_are_faults_of_the_call(arguments, fault):
    assert _checked(arguments, "{}") == (None, [], [fault])


@pytest.mark.parametrize("schema", ["{", "[]", "3", '{"type": "text"}', '{"pattern": "("}', '{"properties": 3}', '{"minimum": "a"}'])
def test_broken_schemas_are_faults_of_the_schema(schema):
    for value in ('"x"', "1", '{"a": 1}'):
        assert _checked(value, schema)[2] in ([], ["schema: not valid"])
    assert ["schema: not valid"] in [_checked(v, schema)[2] for v in ('"x"', "1", '{"a": 1}')]


def test_equal_numbers_have_one_form():
    assert [_checked(n, '{"type": "integer"}')[::2] for n in ("1", "1.0", "10e-1")] == [("1", [])] * 3
    assert json.loads(_checked("0.5", "{}")[0]) == 0.5


ACCOUNT = f"DE{_account_check('DE', '370400440532013000'):02d} 3704 0044 0532 0130 00"


@pytest.mark.parametrize("value", ["12/31/1980", "31/12/1980", "31.12.1980", "123-45-6789", "+44 20 7946 0958", ACCOUNT, "josé.maria", "жанна", "n" * 4_000])
def test_more_formats_are_replaced_and_stay_linked(value):
    text = value + ("@example.com" if value.islower() else "")
    new, n = replace_values(f"see {text}, ok", b"key")
    form = re.sub(r"\d", "9", new)
    assert n == 1 and value not in new and len(new) == len(text) + 8
    assert replace_values(text, b"key")[0] in new and replace_values(text, b"other")[0] not in new
    if not value.islower() and value != ACCOUNT:
        assert form == re.sub(r"\d", "9", f"see {text}, ok")
    assert replace_values(new, b"key")[1] == 1


@pytest.mark.parametrize("text", ["99/99/1980", "000-12-3456", "666-12-3456", "31.02.1999", "GB00 3704 0044 0532 0130 00", "version 10.11.2024.5", "+44 1 2"])
def test_values_that_fail_their_check_stay(text):
    assert replace_values(text, b"key") == (text, 0)

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shopcube.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def brute(text):
    """The plain emails and addresses straight from their patterns."""
    ips = [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    return [m.span() for m in EMAIL.finditer(text)], ips


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a1.2@_-é 5", max_size=40))
def test_plain_spans_equal_the_patterns(text):
    found = pii.plain_spans(text)
    assert ([s[1:] for s in found if s.kind == "email"], [s[1:] for s in found if s.kind == "ip"]) == brute(text)


def spans(text):
    plain = pii.plain_spans(text)
    return {(s.kind, text[s.start:s.end]) for s in plain}, {(s.kind, text[s.start:s.end]) for s in pii.disguised_spans(text, plain)}


# The identifiers below are made up for these tests.
def test_disguises_map_back_to_source_text():
    assert spans("éé write to jo.doe [at] mail (dot) example [dot] com now") == (
        set(), {("email", "jo.doe [at] mail (dot) example [dot] com")})
    assert spans("ask jo at example dot com, please")[1] == {("email", "jo at example dot com")}
    assert spans("ring plus one five five five zero one nine nine eight today")[1] == {
        ("phone", "plus one five five five zero one nine nine eight")}
    assert spans("to jо@example.com")[1] == {("email", "jо@example.com")}  # a Cyrillic o
    assert ("email", "JОHN@EXAMPLE.COM") in spans("to JОHN@EXAMPLE.COM")[1]  # a Cyrillic O
    assert spans("to \u039dINA@EXAMPLE.COM")[1] == {("email", "\u039dINA@EXAMPLE.COM")}  # a Greek N
    assert spans("meet at noon, dot the i; one two three steps") == (set(), set())


def test_words_for_signs_and_digits_count_wherever_they_stand():
    for kind, text in [
            ("email", "john@example dot com"), ("email", "jo at example dot ca"), ("email", "jo at example dot co dot uk"),
            ("email", "jo dot doe at mail.example dot museum"), ("email", "jo [at] example dot com"),
            ("ip", "192 dot 168 dot 0 dot 1"), ("ip", "one nine two dot 168 dot zero dot 1"),
            ("phone", "+1 555 five five five 01 nine nine"), ("phone", "plus 1 555 one two three 4567"),
            ("card", "4111 1111 one one one one 1111"), ("card", "four 1 one 1 1111 1111 1111")]:
        assert (kind, text) in spans(f"it is {text}, he said")[1], text
    for text in ("look at the dot in the middle", "one 1.2.3.4 and 1.2.3.4 one", "two of 10 are at one place", "call one 5 two"):
        assert spans(text)[1] == set(), text


def test_a_disguise_inside_an_identifier_hides_no_part_of_it(spark):
    # a Cyrillic o and a Cyrillic a
    assert spans("to jоhn@example.com") == ({("email", "hn@example.com")}, {("email", "jоhn@example.com")})
    assert spans("to john@mail.exаmple.com") == ({("email", "john@mail.ex")}, {("email", "john@mail.exаmple.com")})
    docs = spark.createDataFrame([("to jоhn@example.com now",), ("to john@mail.exаmple.com now",)], "text string")
    assert [r.t for r in docs.select(pii.mask_personal_data(docs.text).alias("t")).collect()] == ["to <email> now"] * 2


def test_cards_need_a_valid_check_digit():
    assert spans("4111 1111 1111 1111")[0] == {("card", "4111 1111 1111 1111")}
    assert spans("4111 1111 1111 1112")[0] == set()
    assert spans("9" * 5000 + "." + "9" * 5000 + ".1.1")[0] == set()


def test_null_empty_and_clashing_columns(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "y"), (3, "a@b.cd +1 (555) 123-4567 a@b.cd", "z"), (3, "a@b.cd", "z")],
        "doc_id long, text string, plain string")
    rows = sorted(tuple(r) for r in pii.find_personal_data(docs).collect())
    assert rows == [(1, "", ""), (2, "", ""), (3, "email:0:6", "email:0:6"),
                    (3, *["email:0:6,email:25:31,phone:7:24"] * 2)]
    masked = docs.select(pii.mask_personal_data(docs.text).alias("t")).collect()
    assert [r.t for r in masked] == [None, "", "<email> <phone> <email>", "<email>"]
    assert pii.find_personal_data(docs.limit(0)).count() == 0

"""Pages of the portal, and the outcome of each request replayed from them."""

import pytest

from reportlake.functions.html import first_input_value, has_marker

# Made-up pages with the irregular markup that browsers accept.
TOKENS = [
    ('<form><input name="authenticity_token" value="abc"></form>', "abc"),
    ("<INPUT VALUE='a&amp;b' NAME='authenticity_token' />", "a&b"),
    ('<p><div><input type=hidden name=authenticity_token value=q1>', "q1"),
    ('<!-- <input name="authenticity_token" value="old"> --><input name="authenticity_token" value="new">', "new"),
    ('<script>"<input name=\'authenticity_token\' value=\'js\'>"</script>', None),
    ('<input name="authenticity_token" value=""><input name="authenticity_token" value="later">', None),
    ('<input name="authenticity_token"><input name="authenticity_token" value="later">', None),
    ('<input name="token" value="x"><meta name="authenticity_token" value="y">', None),
    ("", None),
    (None, None),
]
EMPTY = '<div><P class="big no-results-label">Nada</div>'
MARKERS = [
    (EMPTY, True),
    ("<p class='no-results-label'>", True),
    ('<p class="no-results-label-2">', False),
    ('<div class="no-results-label">', False),
    ('<!-- <p class="no-results-label"> --><p>12 records</p>', False),
    ('<script>var p = \'<p class="no-results-label">\'</script>', False),
    ("<p class>", False),
    ("", False),
    (None, None),
]


@pytest.mark.parametrize("page,token", TOKENS)
def test_token(page, token):
    assert first_input_value(page) == token


@pytest.mark.parametrize("page,marked", MARKERS)
def test_marker_of_no_results(page, marked):
    assert has_marker(page) is marked


TOKEN, FOUND = TOKENS[0][0], "<p>12 records</p>"
# Per request: its logged attempts (call, attempt, status, page) and its outcome.
HISTORIES = [
    ([], ("failed", 0, 0)),
    ([("token", 1, 200, TOKEN), ("search", 1, 200, FOUND), ("export", 1, 200, None)], ("ok", 3, 3)),
    ([("token", 1, 503, None), ("token", 2, 200, TOKEN), ("search", 1, 429, EMPTY), ("search", 2, 200, EMPTY)], ("empty", 2, 4)),
    ([("token", 1, 200, TOKENS[5][0]), ("search", 1, 200, FOUND), ("export", 1, 200, None)], ("failed", 3, 3)),
    ([("token", 1, 500, TOKEN), ("search", 1, 200, EMPTY)], ("failed", 2, 2)),
    ([("token", 1, 200, TOKEN), ("search", 1, 404, EMPTY)], ("failed", 2, 2)),
    ([("token", 1, 200, TOKEN), ("search", 1, 200, FOUND), ("export", 1, 500, None), ("export", 2, 500, None)], ("failed", 3, 4)),
]

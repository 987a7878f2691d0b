"""HTML to text.

Two cleaners are offered because the jobs built on them give different answers:

* ``strip_tags`` deletes tag-like spans (``<[^<]+?>``) and inserts nothing, so
  adjacent paragraphs fuse and entities stay encoded.  The sentiment dashboard
  and the per-hashtag scorer use it.
* ``html_to_text`` extracts the text pieces between markup, decodes entities,
  trims each piece and joins them with one space.  Rich records use it.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag-like span: '<', one or more characters other than '<', then the first '>'.
TAG_LIKE = r"<[^<]+?>"

# Markup skipped by html_to_text: script and style elements with their bodies,
# comments, and tags ('<' then a letter, '/', '!' or '?', up to the first '>'
# outside a quoted attribute value, which follows a '=').  A '<' that starts none
# of these is text.
MARKUP = (
    r"(?is)<script\b.*?</script\s*>"
    r"|<style\b.*?</style\s*>"
    r"|<!--.*?-->"
    r"""|<[a-z/!?](?:=\s*"[^"]*"|=\s*'[^']*'|=(?!\s*["'])|[^=>])*+>"""
)

# Leading or trailing Unicode white space (Java's UNICODE_CHARACTER_CLASS).
EDGE_SPACE = r"(?U)^\s+|\s+$"

# A character reference: decimal, hexadecimal or named.  The final ';' may be missing.
ENTITY = r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]{1,31};?)"

# Text of every HTML name; older names also count without ';' and at the start of a longer word.
NAMES = json.dumps(dict(sorted(html5.items(), key=lambda item: item[0].endswith(";"))))
OLD_NAME = "^(" + "|".join(sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)) + ")"

# References 128 to 159 mean the characters that Windows-1252 has there.
WINDOWS = json.dumps({n: bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)})


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(content) -> Column:
    """Delete every tag-like span; null stays null and '' stays ''."""
    return F.regexp_replace(_col(content), TAG_LIKE, "")


def _reference_text(ref: Column) -> Column:
    """Text of one character reference (the part after '&')."""
    names = F.from_json(F.lit(NAMES), "map<string,string>")
    windows = F.from_json(F.lit(WINDOWS), "map<string,string>")
    digits = F.regexp_extract(ref, "^#[xX]?0*([0-9a-fA-F]*)", 1)
    some = F.when(digits == "", "0").when(F.length(digits) <= 8, digits)  # more are beyond any character
    hexadecimal = F.lower(F.substring(ref, 2, 1)) == "x"
    code = F.when(hexadecimal, F.conv(some, 16, 10)).otherwise(some).try_cast("long")
    invalid = code.isNull() | (code == 0) | code.between(0xD800, 0xDFFF) | (code > 0x10FFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    numeric = F.when(invalid, F.lit("\ufffd")).when(code.between(128, 159), F.try_element_at(windows, code.cast("string"))).otherwise(char)
    old = F.regexp_extract(ref, OLD_NAME, 1)
    rest = F.substring(ref, F.length(old) + 1, F.length(ref))
    return (
        F.when(ref.startswith("#"), numeric)
        .when(ref.endswith(";") & F.try_element_at(names, ref).isNotNull(), F.try_element_at(names, ref))
        .when(old != "", F.concat(F.try_element_at(names, old), rest))
        .otherwise(F.concat(F.lit("&"), ref))
    )


def decode_entities(text) -> Column:
    """Decode character references as browsers do: decimal, hexadecimal and all HTML
    names, with or without the final ';'; an unknown name stays as written.

    The text is split around the references, each reference is turned into
    its character, and the pieces are glued back; text without '&' is
    returned as it is.
    """
    text = _col(text)
    parts = F.split(text, ENTITY)
    refs = F.transform(F.regexp_extract_all(text, F.lit(ENTITY), 1), _reference_text)
    glued = F.zip_with(parts, F.concat(refs, F.array(F.lit(""))), lambda a, b: F.concat(a, b))
    return F.when(F.instr(text, "&") > 0, F.array_join(glued, "")).otherwise(text)


# Breaks up a comment that is never closed, so that its end is not looked for.
UNCLOSED = "<!\ufdd0--"


def _pieces(text: Column) -> Column:
    """Text pieces between markup, in time that grows with the length of the text.

    A pattern that finds no end searches the rest of the text, from every
    place where it might begin.  No comment begins after the last "-->",
    and no markup at all after the last ">", so neither is tried there.
    """
    after_comments = F.substring_index(text, "-->", -1)
    before = F.left(text, F.length(text) - F.length(after_comments))
    marked = F.when(
        F.instr(text, "<!--") > 0, F.concat(before, F.replace(after_comments, F.lit("<!--"), F.lit(UNCLOSED)))
    ).otherwise(text)
    rest = F.substring_index(marked, ">", -1)
    pieces = F.split(F.left(marked, F.length(marked) - F.length(rest)), MARKUP)
    whole = F.concat(F.slice(pieces, 1, F.size(pieces) - 1), F.array(F.concat(F.element_at(pieces, -1), rest)))
    return F.transform(whole, lambda p: F.replace(p, F.lit(UNCLOSED), F.lit("<!--")))


def html_to_text(content) -> Column:
    """Readable text of an HTML fragment; null or empty input gives ''."""
    pieces = _pieces(F.coalesce(_col(content), F.lit("")))
    cleaned = F.transform(pieces, lambda p: F.regexp_replace(decode_entities(p), EDGE_SPACE, ""))
    return F.array_join(F.filter(cleaned, lambda p: F.length(p) > 0), " ")


def preview(text, n: int) -> Column:
    """First ``n`` code points of ``text`` followed by '...', always added; null reads as ''."""
    return F.concat(F.substring(F.coalesce(_col(text), F.lit("")), 1, n), F.lit("..."))


NO_TEXT = "[No text]"


def display_text(content) -> Column:
    """Text the sentiment dashboard shows: a placeholder when the content is null
    or '', else the tag-stripped content (so '<p></p>' gives '')."""
    content = _col(content)
    return F.when(content.isNull() | (content == ""), F.lit(NO_TEXT)).otherwise(strip_tags(content))

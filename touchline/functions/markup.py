"""Read HTML with Spark's built-in string, regex and array functions.

Elements are cut out with regular expressions and array functions that run
inside the JVM, next to the data, without a Python round trip per page. They
can't count nested tables, so visible_markup() takes those out of their cells
first. An element that is not closed before the end of the
page runs to the end of the page, as an HTML parser would close it there.

Every function here takes and returns ``Column`` expressions.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments and scripts hide markup from a parser, so they are removed first.
_HIDDEN = r"(?s)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script\s*>|\z))"

# One token per character reference or per run of plain text.
_ENTITY_TOKENS = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);?|[^&]+|&"


# Named character references of HTML 5 (the standard library's table), as one
# "name<US>text<RS>..." literal that the optimizer folds into a constant map.
_ENTITY_TABLE = "\x1e".join(f"{name}\x1f{text}" for name, text in sorted(html5.items()))
# Old names also count without a semicolon, and before more letters; the longest fits.
_OPEN_NAMES = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True))


def _named_entities() -> Column:
    """Map from entity name to its character."""
    return F.str_to_map(F.lit(_ENTITY_TABLE), F.lit("\x1e"), F.lit("\x1f"))


def _codepoint_text(codepoint: Column) -> Column:
    """The one-character string of a Unicode code point (null when out of range)."""
    valid = (codepoint > 0) & (codepoint <= 0x10FFFF) & ~codepoint.between(0xD800, 0xDFFF)
    as_utf32 = F.unhex(F.lpad(F.hex(codepoint), 8, "0"))
    return F.when(valid, F.decode(as_utf32, "UTF-32")).otherwise(F.lit("�"))


def _before(stop: str) -> str:
    """Pattern for everything up to a tag that begins with ``<`` and ``stop``, or to the end of the text.

    It runs over text between tags without trying ``stop`` at every character, and never goes back.
    """
    return rf"(?:[^<]+|<(?!{stop}))*+"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, a function of one Column.

    A sub-expression used several times inside ``body`` is then computed once
    per row instead of once per use.
    """
    return F.aggregate(F.array().cast("array<int>"), value, lambda acc, _: acc, body)


def decode_entities(text: Column) -> Column:
    """Replace named and numeric character references by their characters.

    Unknown names stay as written, like an HTML parser leaves them.
    """
    names = _named_entities()

    def one(token: Column) -> Column:
        number = F.regexp_extract(token, r"^&#[xX]?([0-9a-fA-F]+);?$", 1)
        start = F.regexp_extract(token, f"^&({_OPEN_NAMES})", 1)
        return (
            F.when(token.rlike(r"^&#[xX]"), _codepoint_text(F.conv(number, 16, 10).try_cast("bigint")))
            .when(token.rlike(r"^&#[0-9]"), _codepoint_text(number.try_cast("bigint")))
            .when(token.rlike(r"^&[A-Za-z]"), F.coalesce(
                F.try_element_at(names, F.substring(token, 2, F.length(token) - 1)),
                F.concat(F.try_element_at(names, start), F.substring(token, F.length(start) + 2, F.length(token))),
                token))
            .otherwise(token)
        )

    def decode(t: Column) -> Column:
        tokens = F.regexp_extract_all(t, F.lit(_ENTITY_TOKENS), 0)
        return F.when(F.instr(t, "&") > 0, F.array_join(F.transform(tokens, one), "")).otherwise(t)

    return let(text, decode)


def strip_hidden(html: Column) -> Column:
    """The page without comments and scripts."""
    return F.regexp_replace(html, F.lit(_HIDDEN), F.lit(""))


_TABLE_PARTS = r"(?i)<(/?)(table|caption|colgroup|thead|tbody|tfoot|tr|t[hd])(?=[\s>/])"
_TABLE_END = r"(?i)^</table"
# Every page is searched for these, and sets of letters are found faster than (?i).
_TABLE_TAG = r"</?[tT][aA][bB][lL][eE](?=[\s>/])"


def _without_parts(table: Column) -> Column:
    """A table's markup with its text and links, but nothing that reads as a table."""
    return F.regexp_replace(table, F.lit(_TABLE_PARTS), F.lit("<$1nested-$2"))


def _flattened(html: Column) -> Column:
    """The page with each nested table's text left in its cell, and the table itself at the end of the page.

    A fold over the pieces between table tags keeps the tables that are open as a stack.
    """
    pieces = F.split(html, r"(?i)(?=</?table[\s>/])")
    stack = F.struct(F.array(F.lit("")).alias("open"), F.array().cast("array<int>").alias("at"),
                     F.array().cast("array<struct<at:int,html:string>>").alias("nested"))

    def with_text(opened: Column, text: Column) -> Column:
        return F.array_append(F.slice(opened, 1, F.size(opened) - 1), F.concat(F.element_at(opened, -1), text))

    def closed(acc: Column) -> Column:
        """The last open table becomes text of what it stands in; a nested one is also kept."""
        table, rest, nested = F.element_at(acc["open"], -1), F.slice(acc["open"], 1, F.size(acc["open"]) - 1), F.size(acc["open"]) > 2
        kept = F.struct(F.element_at(acc["at"], -1).alias("at"), table.alias("html"))
        return F.struct(with_text(rest, F.when(nested, _without_parts(table)).otherwise(table)).alias("open"),
                        F.slice(acc["at"], 1, F.size(acc["at"]) - 1).alias("at"),
                        F.when(nested, F.array_append(acc["nested"], kept)).otherwise(acc["nested"]).alias("nested"))

    def step(acc: Column, piece: Column) -> Column:
        opened, at, text = acc["open"], acc["at"], piece["html"]
        end = F.regexp_extract(text, r"^[^>]*>?", 0)
        ended = let(F.struct(with_text(opened, end).alias("open"), at.alias("at"), acc["nested"].alias("nested")), closed)
        return (F.when(text.rlike(_TABLE_END) & (F.size(opened) > 1), let(ended, lambda a: F.struct(
                    with_text(a["open"], F.substr(text, F.length(end) + 1)).alias("open"), a["at"].alias("at"), a["nested"].alias("nested"))))
                .when(text.rlike(r"(?i)^<table[\s>/]"), F.struct(
                    F.array_append(opened, text).alias("open"), F.array_append(at, piece["at"]).alias("at"), acc["nested"].alias("nested")))
                .otherwise(F.struct(with_text(opened, text).alias("open"), at.alias("at"), acc["nested"].alias("nested"))))

    numbered = F.transform(pieces, lambda piece, k: F.struct(k.cast("int").alias("at"), piece.alias("html")))

    def page(acc: Column) -> Column:
        whole = F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(acc["at"]), F.lit(1))), acc,
                            lambda a, _: F.when(F.size(a["open"]) > 1, closed(a)).otherwise(a))  # what the page leaves open ends with it
        return let(whole, lambda a: F.concat(F.get(a["open"], 0), F.array_join(F.transform(F.array_sort(a["nested"]), lambda n: n["html"]), "")))

    return F.aggregate(numbered, stack, step, page)


def visible_markup(html: Column) -> Column:
    """The page without comments and scripts, and without tables inside tables: those follow at its end.

    A nested table then neither ends the table around it nor adds rows or cells to it, but
    its text stays part of its cell, and it can be read by its own id.
    """
    return without_nested_tables(strip_hidden(html))


def without_nested_tables(page: Column) -> Column:
    """A page without comments and scripts, with its nested tables at its end (see ``visible_markup``)."""
    def flat(clean: Column) -> Column:
        tags = F.lower(F.array_join(F.regexp_extract_all(clean, F.lit(_TABLE_TAG), 0), ""))
        return F.when(F.instr(tags, "<table<table") > 0, _flattened(clean)).otherwise(clean)

    return let(page, flat)


def strip_ws(text: Column) -> Column:
    """Trim Unicode white space at both ends, as Python's ``str.strip`` does."""
    return F.regexp_replace(text, F.lit(r"(?U)^\s+|\s+$"), F.lit(""))


def text_content(inner_html: Column) -> Column:
    """Text of an element: tags dropped, entities decoded, white space trimmed, '' as null."""
    text = strip_ws(decode_entities(F.regexp_replace(inner_html, F.lit(r"<[^>]*>"), F.lit(""))))
    return let(text, lambda t: F.when(t != "", t))


def attribute(open_tag: Column, name: str) -> Column:
    """Value of attribute ``name`` in an opening tag, either quote or none; null when absent.

    Values are returned as written: ids, classes, data-stat names and links
    on these pages carry no character references.
    """
    value = rf"""(?i)[\s"']{name}\s*=\s*["']?((?<=")[^"]*(?=")|(?<=')[^']*(?=')|(?<!["'])[^\s"'>]+)"""
    return F.get(F.regexp_extract_all(open_tag, F.lit(value), 1), 0)


def has_class_token(open_tag: Column, token: str) -> Column:
    """True when the class attribute of an opening tag holds ``token`` as a whole word."""
    classes = F.coalesce(attribute(open_tag, "class"), F.lit(""))
    return F.array_contains(F.split(strip_ws(classes), r"\s+"), token)


def class_tokens(open_tag: Column) -> Column:
    """The whitespace-separated tokens of the class attribute (empty when absent)."""
    classes = strip_ws(F.coalesce(attribute(open_tag, "class"), F.lit("")))
    return F.when(classes == "", F.array().cast("array<string>")).otherwise(F.split(classes, r"\s+"))


def first_href(inner_html: Column) -> Column:
    """href of the first ``a`` element, null when there is none."""
    tag = F.regexp_extract(inner_html, r"(?is)<a\b[^>]*>", 0)
    return F.when(tag != "", attribute(tag, "href"))


def split_elements(html: Column, tag: str, stop: str | None = None) -> Column:
    """Each ``<tag ...>`` opening in ``html`` with what follows it, up to the next one (or the next ``stop``, a pattern that includes ``tag``)."""
    return F.regexp_extract_all(html, F.lit(rf"(?i)<{tag}[\s>/]{_before(rf'{stop or tag}[\s>/]')}"), 0)


def split_at_tags(html: Column, tag: str) -> Column:
    """Each opening and end tag of ``tag`` in ``html`` with what follows it, up to the next one."""
    start = rf"/?{tag}[\s>/]"
    return F.regexp_extract_all(html, F.lit(f"(?i)<{start}{_before(start)}"), 0)


def open_tag(chunk: Column) -> Column:
    """The opening tag at the start of a chunk."""
    # Searching bytes for the first ">" spares a regular expression the decoding of a long chunk.
    return F.when(chunk.startswith("<") & F.contains(chunk, F.lit(">")), F.concat(F.substring_index(chunk, ">", 1), F.lit(">"))).otherwise(
        F.when(chunk.isNotNull(), F.lit("")))


def element_body(chunk: Column, tag: str) -> Column:
    """Content after the opening tag up to its end tag or the end of the text."""
    return F.regexp_extract(chunk, rf"(?i)^<{tag}\b[^>]*>({_before(rf'/{tag}\s*>')})", 1)


def tables(html: Column) -> Column:
    """Tables of a page as ``array<struct<id, body>>``, in document order."""
    return F.transform(
        split_elements(html, "table"),
        lambda c: F.struct(attribute(open_tag(c), "id").alias("id"),
                           element_body(c, "table").alias("body")),
    )


def section(table_body: Column, name: str) -> Column:
    """Content of the first ``thead``, ``tbody`` or ``tfoot`` of a table; null when absent.

    A section without an end tag ends where the next one begins.
    """
    body = _before(rf"/{name}\s*>|(?:thead|tbody|tfoot)[\s>/]")
    return F.get(F.regexp_extract_all(table_body, F.lit(rf"(?is)<{name}\b[^>]*>({body}).*"), 1), 0)


def table_foot(table: Column) -> Column:
    """The first ``tfoot`` of a table, from its opening tag to its end (see ``section``); '' when absent.

    ``table`` begins with the opening tag of the table.
    """
    end = r"/table\s*>"
    return F.regexp_extract(table, (
        rf"(?i)^<table\b[^>]*>{_before(rf'(?:{end}|tfoot\b)')}(<tfoot\b(?:[^<>]+|<(?!{end}))*+>"
        rf"{_before(rf'(?:{end}|/tfoot\s*>|(?:thead|tbody|tfoot)[\s>/])')})"), 1)


def rows(section_html: Column) -> Column:
    """Rows of a table section as ``array<struct<tag, body>>``."""
    return F.transform(
        split_elements(section_html, "tr"),
        lambda c: F.struct(open_tag(c).alias("tag"), element_body(c, "tr").alias("body")),
    )


def cells(row_body: Column) -> Column:
    """``th`` and ``td`` cells of a row as ``array<struct<kind, stat, inner>>``.

    ``kind`` is ``th`` or ``td``, ``stat`` the ``data-stat`` attribute.
    """
    return F.transform(
        split_elements(row_body, "t[hd]"),
        lambda c: F.struct(
            F.lower(F.substring(c, 2, 2)).alias("kind"),
            attribute(open_tag(c), "data-stat").alias("stat"),
            element_body(c, "t[hd]").alias("inner"),
        ),
    )


def mangle_labels(labels: Column) -> Column:
    """Make header labels unique: a label seen again gets '.1', '.2' in order."""
    named = F.transform(labels, lambda l, i: F.coalesce(l, F.concat(F.lit("Unnamed: "), i.cast("string"))))

    def unique(all_labels: Column) -> Column:
        def one(label: Column, i: Column) -> Column:
            seen = F.size(F.filter(F.slice(all_labels, 1, i), lambda x: x == label))
            return F.when(seen > 0, F.concat(label, F.lit("."), seen.cast("string"))).otherwise(label)

        return F.transform(all_labels, one)

    return let(named, unique)


def first_cell(cells_col: Column, stat: str, kind: str | None = "td") -> Column:
    """The first cell of an array of cells whose ``data-stat`` is exactly ``stat``."""
    def match(c: Column) -> Column:
        cond = c["stat"] == F.lit(stat)
        return cond & (c["kind"] == F.lit(kind)) if kind else cond
    return F.get(F.filter(cells_col, match), 0)


def read_int(text: Column) -> Column:
    """An integer written with ASCII digits and an optional sign; null otherwise."""
    t = strip_ws(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def read_decimal(text: Column) -> Column:
    """A decimal number such as ``1.7``, ``-0.5`` or ``2``; null otherwise."""
    t = strip_ws(text)
    return F.when(t.rlike(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"), t.try_cast("double"))

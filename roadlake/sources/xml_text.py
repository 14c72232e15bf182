"""Parse whole XML documents with ``from_xml`` as strictly as a conforming parser would.

Spark's parser matches names case-insensitively, does not expand declared entities, and accepts any
content after the root element. Preprocessing works around each of these, guarded by a cheap check.
The functions build SQL strings, which are passed to Spark in one call regardless of nesting depth.
"""

XML_OPTIONS = {
    # XML names cannot start with @ or #, so elements cannot collide with attribute or text fields.
    "attributePrefix": "@",
    "valueTag": "#text",
    "columnNameOfCorruptRecord": "#corrupt",
    "ignoreSurroundingSpaces": "false",
}

# ``from_xml`` runtime is quadratic in the number of child elements, so large files are parsed in
# chunks of roughly this many characters.
CHUNK_CHARS = 200_000

# Reject a file if entity expansion would exceed this multiple of its size plus 1 MB.
MAX_ENTITY_EXPANSION = 10

_END_MARKER = "read_to_the_end"
_QUOTED_PATTERN = r""""[^"]*+"|'[^']*+'"""
_COMMENT_PATTERN = r"<!--(?:[^-]++|-(?!-))*+-->"
_VERBATIM_PATTERN = rf"{_COMMENT_PATTERN}|<!\[CDATA\[(?>.*?\]\]>)|<\?(?>.*?\?>)"
_DOCTYPE_PATTERN = rf"""<!DOCTYPE(?:[^\["'>]++|{_QUOTED_PATTERN}|\[(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^\]])*+\])*+>"""

# Content allowed before and after the root: whitespace, comments and processing instructions.
_OUTSIDE_ROOT_PATTERN = rf"(?:[ \t\r\n]++|{_COMMENT_PATTERN}|<\?(?!xml\s)(?>.*?\?>))*+"
_PROLOG_PATTERN = rf"\x{{FEFF}}?(?:<\?xml\s[^>]*+>)?{_OUTSIDE_ROOT_PATTERN}"


def children(
    xml_expr: str,
    root_tag: str,
    child_tag: str,
    schema: str,
    chunk_chars: int = CHUNK_CHARS,
) -> str:
    """Build SQL that parses the root's direct ``child_tag`` children, or yields null if malformed.

    Names in ``schema`` must be lowercase. A well-formed chunk proves that the split after it fell
    between two children of a root named ``root_tag``. If a chunk before the last is malformed, the
    split may be the cause, so the file is parsed again without chunking.
    """
    options_sql = ", ".join(
        _sql_literal(item) for option in XML_OPTIONS.items() for item in option
    )
    root_schema = _sql_literal(
        f"{child_tag} array<struct<{schema}>>, {_END_MARKER} string, `#corrupt` string"
    )
    return f"""flatten(aggregate(
        array(true, false),
        CAST(NULL AS array<array<struct<{schema}>>>),
        (pieces, cut) -> CASE
            WHEN NOT exists(slice(pieces, 1, array_size(pieces) - 1), found -> found IS NULL)
            THEN pieces
            ELSE transform(
                transform(
                    flatten(transform(
                        array({_expand_entities(xml_expr)}), whole -> {_split_into_chunks(root_tag, child_tag, chunk_chars)}
                    )),
                    piece -> from_xml({_preprocess_xml("piece")}, {root_schema}, map({options_sql}))
                ),
                file -> CASE WHEN file.`#corrupt` IS NULL AND file.{_END_MARKER} IS NOT NULL
                    THEN coalesce(file.{child_tag}, array()) END
            )
        END
    ))"""


def _sql_literal(value: str) -> str:
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("\0", "\\u0000")
        + "'"
    )


def _replace(expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({expr}, {_sql_literal(f'(?s){pattern}')}, {_sql_literal(replacement)})"


def _split_into_chunks(root_tag: str, child_tag: str, chunk_chars: int) -> str:
    """Build SQL that chunks a document by closing and reopening the root between children.

    NUL is a safe chunk delimiter because it cannot appear in well-formed XML.
    """
    chunk_pattern = rf"\G.{{{chunk_chars}}}+.*?</{child_tag}>(?=\s*+<{child_tag}\s)"
    delimited_xml = _replace("whole", chunk_pattern, f"$0</{root_tag}>\0<{root_tag}>")
    delimiter = _sql_literal("\0")
    should_split = f"cut AND octet_length(whole) > {chunk_chars} AND NOT contains(whole, {delimiter})"
    return f"if({should_split}, split({delimited_xml}, {delimiter}), array(whole))"


def _expand_entities(xml_expr: str) -> str:
    """Build SQL that expands internal entities. External entities are left unresolved."""
    doctype = f"regexp_extract({xml_expr}, {_sql_literal(rf'(?s)^{_PROLOG_PATTERN}({_DOCTYPE_PATTERN})')})"
    entity_pattern = _sql_literal(
        rf"(?s)<!ENTITY\s++([^\s%]++)\s++({_QUOTED_PATTERN})\s*+>"
    )
    declarations = f"regexp_extract_all({doctype}, {entity_pattern}, 0)"
    entity_ref = f"concat('&', regexp_extract(entity, {entity_pattern}, 1), ';')"
    entity_value = _replace(
        f"regexp_extract(entity, {entity_pattern}, 2)", r"\A.|.\z", ""
    )
    ref_count = f"(octet_length(so_far) - octet_length(replace(so_far, {entity_ref}))) / octet_length({entity_ref})"
    remaining_bytes = f"{MAX_ENTITY_EXPANSION}L * octet_length({xml_expr}) + 1e6 - octet_length(so_far)"
    # An entity may reference an earlier or later one, so apply the declarations in both directions.
    return f"""if(contains({xml_expr}, '<!ENTITY'), aggregate(
        concat({declarations}, reverse({declarations})),
        {xml_expr},
        (so_far, entity) ->
            if({ref_count} * octet_length(entity) <= {remaining_bytes}, replace(so_far, {entity_ref}, {entity_value}), '')
    ), {xml_expr})"""


def _preprocess_xml(xml_expr: str) -> str:
    """Build SQL that prefixes names containing uppercase letters and inserts an end marker.

    The marker precedes the last closing tag, so it parses as a child of the root only if the root
    closes last. A self-closing root is expanded so it can hold the marker.
    """
    marker = f"<{_END_MARKER}>yes</{_END_MARKER}>"
    # Fast path: nearly every file ends with its closing tag, so avoid searching from the start.
    tail = f"substring_index({xml_expr}, '<', -1)"
    insert_position = f"octet_length({xml_expr}) - octet_length({tail})"
    fast_path_sql = (
        f"string(overlay(binary({xml_expr}), binary('{marker}'), {insert_position}, 0))"
    )
    closing_tag_pattern = _sql_literal(r"\A/\w++>[ \t\r\n]*+\z")
    uppercase_pattern = _sql_literal(r"[A-Z](?:(?<=<[a-z]{0,9}[A-Z])|[a-z]*+\s*+=)")

    skip_pattern = rf"""{_VERBATIM_PATTERN}|{_DOCTYPE_PATTERN}|(?<=>)[^<]++|{_QUOTED_PATTERN}|[a-z]++(?![A-Z])|[^A-Za-z"']"""
    prefixed_xml = _replace(
        xml_expr, rf"\G((?:{skip_pattern})*+)([A-Za-z]++)", "$1x-$2"
    )
    before_root_pattern = (
        rf"\A({_PROLOG_PATTERN}(?:{_DOCTYPE_PATTERN}{_OUTSIDE_ROOT_PATTERN})?"
    )
    expanded_xml = _replace(
        prefixed_xml, rf"{before_root_pattern}<([^\s<>/]++)[^<>]*)/>", "$1></$2>"
    )
    fallback_sql = _replace(
        expanded_xml, rf"\A(.*)(?=</[^<>]++>{_OUTSIDE_ROOT_PATTERN}\z)", f"$1{marker}"
    )
    use_fast_path = f"{tail} RLIKE {closing_tag_pattern} AND {xml_expr} NOT RLIKE {uppercase_pattern}"
    return f"if({use_fast_path}, {fast_path_sql}, {fallback_sql})"

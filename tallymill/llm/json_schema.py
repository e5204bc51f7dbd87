"""JSON Schema validation using SQL expressions.

A schema is compiled once into a flat list of typed rules, and values are validated against it.
The keywords in ``VALIDATED_KEYWORDS`` are supported at any depth; ``$ref`` may point anywhere in
the schema, including recursively. Applicable keywords that cannot be validated are reported, for
example as ``unchecked:uniqueItems``, so a call never passes validation silently.
"""

from __future__ import annotations

_NUMBER = "try_cast(node.json AS double)"
_TEXT = """if(startswith(node.json, '"'), cast(node.value AS string), NULL)"""
_TYPES = f"""CASE left(node.json, 1)
    WHEN '{{' THEN array('object') WHEN '[' THEN array('array') WHEN '"' THEN array('string')
    WHEN 't' THEN array('boolean') WHEN 'f' THEN array('boolean') WHEN 'n' THEN array('null')
    ELSE if({_NUMBER} % 1 = 0, array('number', 'integer'), array('number')) END"""

# Maps each bound keyword to the comparison that is true when a value violates it.
_BOUND_KEYWORDS = {
    "minimum": f"> {_NUMBER}",
    "maximum": f"< {_NUMBER}",
    "exclusiveMinimum": f">= {_NUMBER}",
    "exclusiveMaximum": f"<= {_NUMBER}",
    "minLength": f"> length({_TEXT})",
    "maxLength": f"< length({_TEXT})",
    "minItems": "> array_size(node.elements)",
    "maxItems": "< array_size(node.elements)",
}

# Keywords whose value is a single schema, a list of schemas, or a map of names to schemas.
_SINGLE_SCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_SCHEMA_LIST_KEYWORDS = ("allOf", "anyOf", "oneOf")
_SCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")

_SIMPLE_KEYWORDS = ("type", "enum", "const", "pattern", "required", "$ref")
VALIDATED_KEYWORDS = (
    *_SIMPLE_KEYWORDS,
    *_BOUND_KEYWORDS,
    *_SINGLE_SCHEMA_KEYWORDS,
    *_SCHEMA_LIST_KEYWORDS,
    *_SCHEMA_MAP_KEYWORDS,
)
# Descriptive keywords that do not affect validation.
ANNOTATION_KEYWORDS = (
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
    "readOnly",
    "writeOnly",
)

# Maximum nesting depth accepted by Spark's JSON parser.
_MAX_NESTING = 1000


def let_sql(body: str, **bindings: str) -> str:
    """Wrap SQL ``body`` in let bindings, each evaluated once and visible to later bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _concat_arrays(*arrays: str) -> str:
    return f"flatten(array_compact(array({', '.join(arrays)})))"


def _get_keyword(name: str, data_type: str = "variant") -> str:
    return f"""try_variant_get(part.schema, '$["{name}"]', '{data_type}')"""


def _get_subschemas(keyword: str) -> str:
    """Build SQL for ``part``'s subschemas under ``keyword``, with their names and JSON pointers."""
    base_pointer = f"part.pointer || '/{keyword}'"
    if keyword in _SINGLE_SCHEMA_KEYWORDS:
        single_entry = f"struct('' AS name, {base_pointer} AS pointer, {_get_keyword(keyword)} AS schema)"
        return f"if({_get_keyword(keyword)} IS NULL, NULL, array({single_entry}))"
    if keyword in _SCHEMA_LIST_KEYWORDS:
        entry = f"struct('' AS name, {base_pointer} || '/' || n AS pointer, listed AS schema)"
        return f"transform({_get_keyword(keyword, 'array<variant>')}, (listed, n) -> {entry})"
    pointer = (
        f"{base_pointer} || '/' || replace(replace(field.key, '~', '~0'), '/', '~1')"
    )
    entry = f"struct(field.key AS name, {pointer} AS pointer, field.value AS schema)"
    return f"transform(map_entries({_get_keyword(keyword, 'map<string, variant>')}), field -> {entry})"


def _rule_sql() -> str:
    """Build SQL for ``part``'s rule, which references other schemas by index in ``pointers``."""

    def rule_index(pointer: str) -> str:
        return f"int(nullif(array_position(pointers, {pointer}), 0)) - 1"

    def rule_indices(keyword: str) -> str:
        return (
            f"transform({_get_subschemas(keyword)}, sub -> {rule_index('sub.pointer')})"
        )

    bounds = (
        f"try_cast(to_json({_get_keyword(name)}) AS double) AS {name}"
        for name in _BOUND_KEYWORDS
    )
    property_names = f"transform({_get_subschemas('properties')}, sub -> sub.name)"
    ref_index = rule_index(
        f"try_url_decode(replace({_get_keyword('$ref', 'string')}, '+', '%2B'))"
    )
    pattern = f"try_reflect('java.util.regex.Pattern', 'compile', {_get_keyword('pattern', 'string')})"
    unsupported = {
        "$ref": f"{ref_index} IS NULL",
        "pattern": f"{pattern} IS NULL",
        "items": f"{_get_keyword('items', 'array<variant>')} IS NOT NULL",
    }
    schema_keys = "map_keys(try_cast(part.schema AS map<string, variant>))"
    is_unchecked = " OR ".join(
        f"word = '{keyword}' AND {condition}"
        for keyword, condition in unsupported.items()
    )
    alternatives = (
        f"struct('{keyword}' AS keyword, {rule_indices(keyword)} AS rules)"
        for keyword in ("anyOf", "oneOf", "not")
    )
    return f"""struct(
        part.pointer,
        CASE to_json(part.schema) WHEN 'false' THEN array() ELSE coalesce(
            {_get_keyword("type", "array<string>")}, array({_get_keyword("type", "string")})) END AS types,
        transform({_get_keyword("enum", "array<variant>")}, choice -> to_json(choice)) AS choices,
        to_json({_get_keyword("const")}) AS constant,
        {", ".join(bounds)},
        {pattern} AS pattern,
        {_get_keyword("required", "array<string>")} AS required,
        NOT {_get_keyword("additionalProperties", "boolean")} AS closed,
        nvl(map_from_arrays({property_names}, {rule_indices("properties")}), map()) AS fields,
        {rule_indices("additionalProperties")}[0] AS others,
        {rule_indices("items")}[0] AS items,
        {ref_index} IS NOT NULL AS refers,
        array_compact({_concat_arrays(f"array({ref_index})", rule_indices("allOf"))}) AS also,
        filter(array({", ".join(alternatives)}), it -> it.rules IS NOT NULL) AS alternatives,
        filter({schema_keys}, word -> word NOT IN {VALIDATED_KEYWORDS + ANNOTATION_KEYWORDS} OR {is_unchecked}) AS unchecked)"""


def compile_schema_rules(schema: str) -> str:
    """Build SQL that compiles a schema string into one rule per subschema, in breadth-first order.

    A null or unparseable schema accepts every value.
    """
    root = (
        f"array(struct('' AS name, '#' AS pointer, try_parse_json({schema}) AS schema))"
    )
    subschemas = _concat_arrays(
        *map(
            _get_subschemas,
            (*_SINGLE_SCHEMA_KEYWORDS, *_SCHEMA_LIST_KEYWORDS, *_SCHEMA_MAP_KEYWORDS),
        )
    )
    rules = let_sql(
        f"transform(walk.done, part -> {_rule_sql()})", pointers="walk.done.pointer"
    )
    return f"""aggregate(
        sequence(0, coalesce(regexp_count({schema}, '[{{]'), 0)),
        struct(slice({root}, 1, 0) AS done, {root} AS level),
        (walk, depth) -> struct(
            walk.done || walk.level AS done,
            flatten(transform(walk.level, part -> {subschemas})) AS level),
        walk -> {rules})"""


def _node_sql(
    path: str, value: str, rule: str, branch: str = "node.branch", visited: str = "NULL"
) -> str:
    """Build SQL for a traversal node that pairs a value with a rule.

    ``branch`` identifies the enclosing ``anyOf``, ``oneOf`` or ``not`` branch, or is 0 if none.
    ``visited`` lists the rules followed to get here on the same value, to break reference cycles.
    """
    return f"""struct({path} AS path, {rule} AS rule, {value} AS value, to_json({value}) AS json,
        try_cast({value} AS map<string, variant>) AS fields,
        try_cast({value} AS array<variant>) AS elements,
        {branch} AS branch, cast({visited} AS array<string>) AS seen)"""


def _node_errors_sql() -> str:
    """Build SQL for the errors on ``node`` itself, each tagged with the branch it invalidates.

    An absent keyword is null and produces no error. The keyword comes first in each comparison, so
    a null short-circuits before the value is converted.
    """
    error_conditions = {
        "wrong_type": f"NOT arrays_overlap(node.rule.types, {_TYPES})",
        "not_in_enum": "NOT array_contains(node.rule.choices, node.json)",
        "not_const": "node.rule.constant != node.json",
        "out_of_range": " OR ".join(
            f"node.rule.{name} {comparison}"
            for name, comparison in _BOUND_KEYWORDS.items()
        ),
        "off_pattern": f"node.rule.pattern IS NOT NULL AND NOT rlike({_TEXT}, node.rule.pattern)",
    }
    missing = "array_except(node.rule.required, map_keys(node.fields))"
    undeclared = "array_except(map_keys(node.fields), map_keys(node.rule.fields))"
    unexpected = f"if(node.rule.closed, {undeclared}, NULL)"
    errors = _concat_arrays(
        *(
            f"if({condition}, array('{code}:' || node.path), NULL)"
            for code, condition in error_conditions.items()
        ),
        f"transform({missing}, name -> 'missing:' || node.path || '.' || name)",
        f"transform({unexpected}, name -> 'unexpected:' || node.path || '.' || name)",
    )
    return _concat_arrays(
        f"transform({errors}, text -> struct(node.branch, text AS text))",
        "transform(node.rule.unchecked, it -> struct(0L AS branch, 'unchecked:' || it AS text))",
    )


_BRANCH_ID = "xxhash64(node.branch, node.path, node.json, place)"
_ALTERNATIVES = f"""transform(node.rule.alternatives, it -> struct(
    node.branch, it.keyword, node.path, transform(it.rules, place -> {_BRANCH_ID}) AS branches))"""


def _children(rules: str) -> str:
    """Build SQL for child nodes: fields and elements with a rule, plus ``node`` per subrule."""
    field_rule_index = (
        "nvl(node.rule.fields[field.key], if(node.rule.closed, NULL, node.rule.others))"
    )
    field_node = _node_sql(
        "node.path || '.' || field.key",
        "field.value",
        f"get({rules}, {field_rule_index})",
    )
    element_node = _node_sql(
        "node.path || '[' || i || ']'", "element", f"get({rules}, node.rule.items)"
    )
    visited = "array_append(nvl(node.seen, array()), node.rule.pointer)"
    required_node, alternative_node = (
        _node_sql("node.path", "node.value", f"{rules}[place]", branch, visited)
        for branch in ("node.branch", _BRANCH_ID)
    )
    children = _concat_arrays(
        f"transform(map_entries(node.fields), field -> {field_node})",
        f"transform(node.elements, (element, i) -> {element_node})",
        f"transform(node.rule.also, place -> {required_node})",
        f"transform(flatten(node.rule.alternatives.rules), place -> {alternative_node})",
    )
    is_unvisited = "array_contains(child.seen, child.rule.pointer) IS NOT TRUE"
    return f"filter({children}, child -> child.rule IS NOT NULL AND {is_unvisited})"


def _resolve_errors_sql() -> str:
    """Build SQL for the errors of a completed ``walk``, resolving alternatives innermost first."""
    passed_count = (
        "size(filter(choice.branches, it -> NOT array_contains(faults.branch, it)))"
    )
    is_satisfied = (
        "decode(choice.keyword, 'anyOf', passed > 0, 'oneOf', passed = 1, passed = 0)"
    )
    error = "struct(choice.branch, 'fails_' || choice.keyword || ':' || choice.path AS text)"
    updated_errors = let_sql(
        f"if({is_satisfied}, faults, faults || array({error}))", passed=passed_count
    )
    return f"""aggregate(reverse(walk.choices), walk.faults, (faults, choice) -> {updated_errors},
        faults -> array_distinct(filter(faults, fault -> fault.branch = 0).text))"""


def violations(value: str, rules: str) -> str:
    """Build SQL that lists a variant's validation errors, such as ``missing:$.city``.

    ``rules`` comes from :func:`compile_schema_rules`. Each step descends one level into the value
    or applies another rule to it. A null value or null rules produce no errors.
    """
    root = _node_sql("'$'", value, f"{rules}[0]", branch="0L")
    # A rule can only be reapplied through a $ref, at most once per nesting level of the value.
    depth_bound = rf"least(regexp_count(to_json({value}), r'[{{\[]'), {_MAX_NESTING})"
    recursion_depth = f"if(array_contains({rules}.refers, true), {depth_bound}, 0)"
    choices_type = "array<struct<branch: long, keyword: string, path: string, branches: array<long>>>"
    return f"""if({value} IS NULL OR {rules} IS NULL, array(), aggregate(
        sequence(1, size({rules}) * ({recursion_depth} + 1)),
        struct(array({root}) AS nodes, cast(array() AS {choices_type}) AS choices,
            cast(array() AS array<struct<branch: bigint, text: string>>) AS faults),
        (walk, step) -> if(size(walk.nodes) = 0, walk, struct(
            flatten(transform(walk.nodes, node -> {_children(rules)})) AS nodes,
            walk.choices || flatten(transform(walk.nodes, node -> {_ALTERNATIVES})) AS choices,
            walk.faults || flatten(transform(walk.nodes, node -> {_node_errors_sql()})) AS faults)),
        walk -> {_resolve_errors_sql()}))"""

"""Generate random SQL queries from a small grammar, with deep nesting and keyword-like identifiers."""

from __future__ import annotations

import random
import re

# Alternatives are separated by |. Each rule's first alternative is non-recursive and is used past the depth limit.
GRAMMAR_RULES = {
    "query": "<select>|<select> <tail>|<select> UNION ALL <select>|WITH <with> <select>|<select> EXCEPT (<query>)",
    "with": 'w AS (<query>)|w (a, b) AS (<query>), "T u" AS (<query>)|RECURSIVE t AS (<query>)',
    "select": "SELECT <items> FROM <from>|SELECT DISTINCT <items> FROM <from> <filters>|select <items>",
    "filters": "WHERE <test>|WHERE <test> GROUP BY <value>, <value>|GROUP\nBY <value> HAVING <test>",
    "tail": "ORDER BY <value>|ORDER BY <value> DESC NULLS FIRST, <value> LIMIT 3|LIMIT 1 OFFSET 2|OFFSET 2",
    "items": "<item>|<item>, <items>|<item>,<item>",
    "item": "<value>|<value> AS <alias>|<value> <alias>|*|<alias>.*|<test> AS <alias>",
    "from": "<source>|<source>, <from>|<join>|<join>, <source>",
    "join": "<source> JOIN <source> ON <test>|<source> LEFT JOIN <source> USING (<name>)|<join> CROSS JOIN <source>",
    "source": "<table>|<table> <alias>|<table> AS <alias>|main.<table> <alias>|(<query>) <alias>|(<query>)|(<join>)",
    "test": (
        "<value> = <value>|<value> IS NOT NULL|<test> AND NOT <test>|(<test> OR <test>)|<value> IN (1, 'x', <value>)"
        "|<value> NOT IN (<query>)|EXISTS (<query>)|<value> BETWEEN <value> AND <value>|<value> LIKE 'from x%'"
    ),
    "value": (
        "<name>|<name>|<alias>.<name>|1.5|'it''s (a'|NULL|<value> * <value>|(<value>)|(<query>)|count(*)"
        "|coalesce(<value>, <value>)|CAST(<value> AS DECIMAL(9, 2))|CASE WHEN <test> THEN <value> ELSE <value> END"
        "|extract(year FROM <value>)|DATE '2020-01-01'|<value> /* ) join z */|trim(<value> FROM <value>)"
        "|sum(<value>) OVER (PARTITION BY <name> ORDER BY <alias>.<name> ROWS 1 PRECEDING)"
    ),
    "name": 'a|B|größe|date|key|first|rank|time|"order"|"a.b ""c"""|`x y`|p',
    "table": 't|U|w|"T u"|`from`|log',
    "alias": 'p|Q|"r s"|t|x1',
}


def generate_random_queries(count: int) -> list[str]:
    rng = random.Random(13)

    def expand(rule: str, depth: int) -> str:
        choices = GRAMMAR_RULES[rule].split("|")
        choice = (
            choices[0]
            if depth > 7 and "<" in GRAMMAR_RULES[rule]
            else rng.choice(choices)
        )
        return re.sub(r"<(\w+)>", lambda match: expand(match[1], depth + 1), choice)

    return [expand("query", 0) for _ in range(count)]

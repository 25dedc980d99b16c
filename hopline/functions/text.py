"""Text cleaning that handles Unicode whitespace and letters, unlike Spark's ``trim`` and ``initcap``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, and a regex that matches any one of them.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"
SPACE = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def squeeze(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def slugify(text: Column | str, separator: str) -> Column:
    """Lowercase the text and join its runs of a-z and 0-9 with ``separator``."""
    return F.btrim(
        F.regexp_replace(F.lower(text), "[^a-z0-9]+", separator), F.lit(separator)
    )


def title_case(text: Column | str) -> Column:
    """Uppercase the first letter in each run of letters and lowercase the rest."""

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.substr(token, F.lit(1), F.lit(1))),
            F.lower(F.substr(token, F.lit(2))),
        )
        return F.when(token.rlike(r"\A\p{L}"), capitalised).otherwise(token)

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0), capitalise),
        "",
    )


def route_name(origin: Column | str, destination: Column | str) -> Column:
    return F.concat(origin, F.lit(" -> "), destination)


def split_route_name(name: Column) -> tuple[Column, Column]:
    """Split a route name on the first ``->`` and trim both parts. With no delimiter, the second part is empty."""
    parts = F.split(name, "->", 2)
    return strip(parts[0]), strip(F.coalesce(F.get(parts, 1), F.lit("")))

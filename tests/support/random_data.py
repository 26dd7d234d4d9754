"""Seeded random messages with colliding field names and mixed value types. All data is synthetic."""

from __future__ import annotations

import random

SCALARS = [
    None,
    True,
    False,
    0,
    -7,
    2**63,
    0.5,
    "",
    "7",
    "0.5",
    "null",
    " x ",
    "é",
    "2025-03-08T23:58:00.5-03:30",
]
EDGE_CASE_FIELD_NAMES = [
    [],
    [None],
    [1, "a"],
    [{"count": 2, "price": 0.5, "sku": "s"}, {"Sku": 1}],
]
ODD_NAMES = ["x", "X", "x.y", "x_y", "y", "x/y"]

# Fields selected by the queries, plus others that map to the same columns. None is a placeholder for a random value.
MESSAGE_TEMPLATE = {
    **dict.fromkeys(
        ["type", "Type", "event", "userId", "userid", "sentAt", "traits", "_metadata"]
    ),
    **dict.fromkeys(["context_page_path", "properties.revenue"]),
    "context": {
        **dict.fromkeys(["locale", "Locale", "os", "page.path", "page_title"]),
        "page": dict.fromkeys(["path", "PATH", "title"]),
        "screen": {"width": None},
        "campaign": dict.fromkeys(["name", "Name"]),
        "device": {"model": None},
        "trace": {"id": None},
    },
    "properties": dict.fromkeys(["revenue", "quantity", "duration", "tags"]),
}


def value(rng: random.Random):
    """Generate a scalar, array, small object or deeply nested object. Keys are sorted so all engines serialize alike."""
    match rng.choices(["scalar", "array", "object", "deep"], weights=[20, 2, 2, 0.3])[
        0
    ]:
        case "scalar":
            return rng.choice(SCALARS)
        case "array":
            return rng.choice(EDGE_CASE_FIELD_NAMES)
        case "object":
            return {
                name: value(rng)
                for name in sorted(rng.sample(ODD_NAMES, rng.randint(0, 2)))
            }
    nested_value = value(rng)
    for _ in range(rng.randint(3, 9)):
        nested_value = {"d": nested_value}
    return nested_value


def generate_payloads(seed: int, count: int) -> list:
    """Generate payloads, each a single object or an array of objects. About a third of the objects share a hot key."""
    rng = random.Random(seed)

    def fill_template(template: dict | None):
        if template is None:
            return value(rng)
        return {
            name: fill_template(child)
            for name, child in template.items()
            if rng.random() < (0.7 if child else 0.35)
        }

    def generate_message() -> dict:
        (key,) = rng.choices(
            ["frequent", f"r{rng.randint(0, count)}", rng.randint(0, 9), None],
            [2, 2, 1, 1],
        )
        return {"messageId": key, **fill_template(MESSAGE_TEMPLATE)}

    return [
        (
            generate_message()
            if rng.random() < 0.8
            else [generate_message(), generate_message()]
        )
        for _ in range(count)
    ]

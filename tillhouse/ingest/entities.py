"""Entity definitions that map the three source APIs to their bronze tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Field:
    """Maps a key in the landing record to a bronze column. ``kind`` selects how the value is parsed."""

    column: str
    key: str
    kind: str = "text"


@dataclass(frozen=True)
class Entity:
    """A source record type. ``name`` is also its folder in the landing zone.

    ``flatten`` maps landing record keys to nested paths in the source record. If it is empty, records
    are landed unchanged. ``constants`` defines bronze columns with a fixed value.
    """

    name: str
    response_table: str
    array_key: str
    bronze_table: str
    fields: tuple[Field, ...]
    flatten: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, str] = field(default_factory=dict)


ORDERS = Entity(
    name="orders",
    response_table="order_responses",
    array_key="carts",
    bronze_table="raw_orders",
    fields=(
        Field("order_id", "id", "whole number"),
        Field("user_id", "userId", "whole number"),
        Field("date", "date", "timestamp"),
        Field("products", "products", "item list"),
    ),
    constants={"status": "unknown"},
)

PRODUCTS = Entity(
    name="products",
    response_table="product_responses",
    array_key="products",
    bronze_table="raw_products",
    fields=(
        Field("product_id", "id", "whole number"),
        Field("title", "title"),
        Field("price", "price", "number"),
        Field("description", "description"),
        Field("category", "category"),
        Field("image", "image"),
    ),
)

# Maps each flattened customer field to its nested path in the customer API's profile.
_CUSTOMER_PATHS = {
    "customer_id": "login.uuid",
    "first_name": "name.first",
    "last_name": "name.last",
    "email": "email",
    "phone": "phone",
    "gender": "gender",
    "date_of_birth": "dob.date",
    "city": "location.city",
    "country": "location.country",
    "registered_at": "registered.date",
}

CUSTOMERS = Entity(
    name="customers",
    response_table="customer_responses",
    array_key="results",
    bronze_table="raw_customers",
    fields=tuple(
        Field(
            key,
            key,
            "timestamp" if key in ("date_of_birth", "registered_at") else "text",
        )
        for key in _CUSTOMER_PATHS
    ),
    flatten=_CUSTOMER_PATHS,
)

ENTITIES = (ORDERS, PRODUCTS, CUSTOMERS)

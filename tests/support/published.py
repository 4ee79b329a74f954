"""Assertions that compare a job's published tables with the reference model."""

from haberdash import Shop
from tests.support.one_by_one import PlainShop, try_parse_json
from tests.support.tables import assert_same_rows, collect_rows


def assert_same_stock(published: Shop, model: PlainShop) -> None:
    """Assert that products match the model, comparing variants as parsed JSON and the rest exactly."""
    products = collect_rows(published.products)
    actual = [row | {"variants": try_parse_json(row["variants"])} for row in products]
    expected = [
        row | {"variants": model.documents[key]} for key, row in model.products.items()
    ]
    assert_same_rows(actual, expected)


def assert_same_orders(published: Shop, model: PlainShop) -> None:
    """Assert that orders and lines match the model on IDs and on every field the model defines."""
    for df, expected in (
        (published.orders, model.orders),
        (published.lines, model.lines),
    ):
        actual = [
            _project_to_shape(row, expected.get(row["id"])) for row in collect_rows(df)
        ]
        assert_same_rows(actual, expected.values())


def _project_to_shape(value, template):
    if isinstance(value, dict) and isinstance(template, dict):
        return {
            name: _project_to_shape(value[name], nested)
            for name, nested in template.items()
        }
    return value

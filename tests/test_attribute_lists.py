"""Universe from separate attribute lists, and the product master drawn from it."""

from basketry.operators.attribute_lists import AttributeLists, universe_of_lists

# An invented shop.
LISTS = AttributeLists(
    device_brands=("Nimbus", "Tarn"), refill_brands=("Tarn", "Vesper", "Oriel"),
    devices=("Mist Column", "Mist Pebble", "Desk Plume"), accessories=("Felt Coaster", "Shelf Hook"),
    spare_parts=("Filter Disc",), scents=("Fig", "Cedar", "Rain", "Tea"), refill_grams=(15, 40),
    bulk_refills=(("Oriel", "Tea", 600, "(Canister)"), ("Tarn", "Fig", 900, None)))


def test_empty_lists_leave_products_out(spark):
    lists = AttributeLists(device_brands=("A",), devices=("Pod",), scents=("Fig",), bulk_refills=(("B", "Mint", 400, None),))
    assert sorted(tuple(r) for r in universe_of_lists(spark, lists).collect()) == [
        ("A Pod", "A", "DEVICE", None, False), ("B Refill Liquid Mint 400", "B", "REFILL", 400, True)]

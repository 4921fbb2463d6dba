"""A small hand-made trade file and the report results it must give.

Every row is made up for the test. Thirteen lines, nine of which survive
cleaning: two headers, a blank line, a subtotal, an empty trade value, an
empty weight, upper- and lower-case spellings, a tie between Goats and
Horses, and a commodity with quotes and a comma.
"""

HEADER = "country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category"

GOLDEN_LINES = [
    HEADER,
    "Brazil;2016;090111;Coffee, green;Export;25;300;Kilograms;300;09_coffee_tea",
    "Brazil;2016;090210;Tea;Export;15;250;Kilograms;250;09_coffee_tea",
    "Brazil;2016;090210;Tea;Export;20;250;Kilograms;250;09_coffee_tea",
    "Brazil;2015;090111;Coffee, green;Export;100;900;Kilograms;900;09_coffee_tea",
    "BRAZIL;2015;090210;Tea;export;;5;Kilograms;5;09_coffee_tea",
    "Brazil;2016;TOTAL;ALL COMMODITIES;Export;99999;99999;No Quantity;;all_commodities",
    "",
    HEADER,
    "Chile;2016;010111;Horses;Import;50;400;Items;1;01_live_animals",
    "Chile;2016;010420;Goats;Import;50;400;Items;8;01_live_animals",
    "Brazil;2015;010410;Sheep;Import;7;;Items;20;01_live_animals",
    "Côte d'Ivoire;2016;180100;\"Raw\" cocoa;Re-Export;1;;No Quantity;;18_cocoa",
]

EXPECTED = {
    "country_transaction_count": [("BRAZIL", 1), ("Brazil", 5)],
    "transactions_per_year": [(2015, 3), (2016, 6)],
    "top_commodity_per_flow": [
        ("Export", "Coffee, green"),
        ("Import", "Goats"),
        ("Re-Export", '"Raw" cocoa'),
        ("export", "Tea"),
    ],
    "top_commodity_per_flow_2016": [
        ("Export", "Tea"),
        ("Import", "Goats"),
        ("Re-Export", '"Raw" cocoa'),
    ],
    "avg_trade_per_year": [(2015, 35.67), (2016, 26.83)],
    "avg_trade_by_unit_year_category": [
        ("Kilograms", 2015, "09_coffee_tea", 50.0),
        ("Kilograms", 2016, "09_coffee_tea", 20.0),
    ],
    "top_commodity_per_year_unit": [
        (2015, "Items", "Sheep"),
        (2015, "Kilograms", "Coffee, green"),
        (2016, "Items", "Goats"),
        (2016, "Kilograms", "Coffee, green"),
        (2016, "No Quantity", '"Raw" cocoa'),
    ],
    "transactions_per_year_flow": [
        (2015, "Export", 1),
        (2015, "Import", 1),
        (2015, "export", 1),
        (2016, "Export", 3),
        (2016, "Import", 2),
        (2016, "Re-Export", 1),
    ],
}

# Report lines as the text sink writes them, in file order.
EXPECTED_LINES = {
    "country_count": ["BRAZIL\t1", "Brazil\t5"],
    "year_count": ["2015\t3", "2016\t6"],
    "top_commodity_flow": [
        "Export\tCoffee, green",
        "Import\tGoats",
        'Re-Export\t"Raw" cocoa',
        "export\tTea",
    ],
    "avg_trade_year": ["2015\t35.67", "2016\t26.83"],
    "avg_trade_unit_year_category": [
        "UnitTypeYearCategory{unitType='Kilograms', year=2015, category='09_coffee_tea'}\t50.00",
        "UnitTypeYearCategory{unitType='Kilograms', year=2016, category='09_coffee_tea'}\t20.00",
    ],
    "top_commodity_year_unit": [
        "2015 Items\tSheep",
        "2015 Kilograms\tCoffee, green",
        "2016 Items\tGoats",
        "2016 Kilograms\tCoffee, green",
        '2016 No Quantity\t"Raw" cocoa',
    ],
    "year_flow_count": [
        "2015 Export\t1",
        "2015 Import\t1",
        "2015 export\t1",
        "2016 Export\t3",
        "2016 Import\t2",
        "2016 Re-Export\t1",
    ],
}


def write_file(path: str, lines: list[str], gzip_it: bool = False) -> None:
    import gzip
    import os

    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if gzip_it else open
    with opener(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def lines_frame(spark, lines: list[str], file_name: str = "incoming/2016/golden.csv"):
    """A (file_name, line_no, value) frame holding ``lines`` as one file."""
    return spark.createDataFrame(
        [(file_name, i + 1, v) for i, v in enumerate(lines)],
        "file_name string, line_no bigint, value string",
    )

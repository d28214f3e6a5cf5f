"""Small hand-made inputs with hand-worked expected results. All rows are made up for the tests."""

from __future__ import annotations

BID_ROWS = [
    # record_id, month, bidding_no, vehicle_class, quota, bids_success, bids_received, premium
    (1, "2023-01", "1", "Category A", "100", "95", "150", "80000"),
    (2, "2023-01", "2", "Category A", "110", "108", "1,200", "82001"),
    (3, "2023-01", "1", "Category B", "50", "50", "90", "100000"),
    (4, "2023-01", "2", "Category B", "60", "58", "95", "n/a"),
    (5, "2023-01", "1", "Category C", "30", "30", "40", "70000"),
    (6, "2023-04", "1", "Category A", "120", "118", "200", "90000"),
    (6, "2023-04", "1", "Category A", "120", "118", "200", "90000"),
    (8, "2023-04", "1", "Category E", None, "", "-", "120000"),
    (9, "2023-07", "1", "Category E", "10", "9", "20", None),
    (10, "2023-12", "1", "Category B", "10.9", "10", "30", "110000"),
    (11, "2023-12", "2", "Category B", "10.8", "10", "31", "1.2e5"),
    (12, "2024-03", "1", "Category A", "90", "90", "130", "70000"),
    (13, "2024-03", "1", None, "5", "5", "5", "5"),
]

FACT_PIPELINE = [
    (1, 202301, 1, 210, 203, 150, 81000.5),
    (2, 202301, 2, 50, 50, 90, 100000.0),
    (3, 202304, 1, 240, 236, 400, 90000.0),
    (4, 202304, 3, 0, 0, 0, 120000.0),
    (5, 202312, 2, 21, 20, 61, 115000.0),
    (6, 202403, 1, 90, 90, 130, 70000.0),
]

FACT_NOTEBOOK = [
    (1, 202301, 1, 210.0, 203.0, 150.0, 81000.5),
    (2, 202301, 2, 110.0, 108.0, 185.0, 100000.0),
    (3, 202304, 1, 240.0, 236.0, 400.0, 90000.0),
    (4, 202304, 3, 0.0, 0.0, 0.0, 120000.0),
    (5, 202307, 3, 10.0, 9.0, 20.0, None),
    (6, 202312, 2, 21.7, 20.0, 61.0, 115000.0),
    (7, 202403, 1, 90.0, 90.0, 130.0, 70000.0),
]

DATE_DIM_PIPELINE = [(202301, 2023, 1, 1), (202304, 2023, 4, 2), (202312, 2023, 12, 4),
                     (202403, 2024, 3, 1)]

PAGE_ROWS = [
    (1, 1, "Example models (g/km)\nA1 Alto (Cat A), Brio (Cat B, hybrid), Cora (electric)\n"
           "A2 Dart (1.4) sport (CatA), (Cat A), Echo (Cat\nA)"),
    (1, 2, "B Fern (Cat B)\nTern (Cat A/B), Gale (Cat E)\nC1 Halo (Cat B)"),
    (2, 1, "No marker here, so no rows"),
    (3, 1, "(g/km) C4 Iris (Cat B), Juno (Category A)"),
]

CAR_RAW = [
    (1, "A1", "A1 Alto", "A"), (2, "A1", "Brio", "B"), (3, "A1", "Cora", None),
    (4, "A2", "A2 Dart  sport", "A"), (5, "A2", "Echo (Cat\nA)", "A"), (6, "B", "B Fern", "B"),
    (7, "T", "Tern", "A"), (8, "T", "Gale", None), (9, "C1", "C1 Halo", "B"),
    (10, "C4", "C4 Iris", "B"), (11, "C4", "Juno", None),
]

CARS_PIPELINE = [
    (1, "A1", "A1 Alto", 1), (2, "A1", "Brio", 2), (4, "A2", "A2 Dart  sport", 1),
    (5, "A2", "Echo (Cat\nA)", 1), (6, "B", "B Fern", 2), (7, None, "Tern", 1),
    (9, "C1", "C1 Halo", 2), (10, "C4", "C4 Iris", 2),
]

CARS_NOTEBOOK = [
    (1, "A1", "A1 Alto", 1), (2, "A1", "Brio", 2), (4, "A1", "A2 Dart  sport", 1),
    (5, "A1", "Echo", 1), (6, "A2", "B Fern", 2), (7, "A3", "Tern", 1),
    (9, "A4", "C1 Halo", 2), (10, "A1", "C4 Iris", 2),
]

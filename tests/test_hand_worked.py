"""Small made-up rows with answers worked out by hand."""

from travel_analytics.plans import airlines, audits, profiles


def test_new_routes(spark):
    def arrivals(n, resident, address, port_state, airline, visa="Pleasure", model="Air"):
        return [(resident, address, port_state, airline, visa, model)] * n

    rows = [
        *arrivals(2, "PERU", "NEVADA", "NEVADA", "AA"),
        *arrivals(3, "PERU", "NEVADA", "TEXAS", "BB"),
        *arrivals(3, "PERU", "NEVADA", "FLORIDA", None),
        *arrivals(1, "PERU", "NEVADA", "OHIO", "AA"),
        *arrivals(2, "PERU", "NEVADA", "OHIO", "AA"),
        *arrivals(9, "PERU", "TEXAS", "TEXAS", "AA"),
        *arrivals(1, "CHAD", "TEXAS", "OHIO", None),
        *arrivals(5, "CHAD", "OHIO", "TEXAS", "AA", visa="Business"),
        *arrivals(5, "CHAD", "OHIO", "TEXAS", "AA", model="Land"),
        *arrivals(5, None, "OHIO", "TEXAS", "AA"),
        *arrivals(5, "CHAD", None, "TEXAS", "AA"),
    ]
    fact = spark.createDataFrame(rows, "resident string, address string, port_state string, airline string, visa string, model string")
    directory = spark.createDataFrame([("AA", "Zeta"), ("AA", "Alpha"), ("AA", "Zeta"), ("BB", "Beta"), (None, "None")], "code string, full_name string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in airlines.new_route_candidates(fact, directory).collect()}
    # Three states and two carriers tie for Nevada; the first name wins.
    assert got == {
        ("PERU", "NEVADA"): (2, 9, 9 / 11, "FLORIDA", 3, "AA", 3, ["Alpha", "Zeta"]),
        ("CHAD", "TEXAS"): (0, 1, 1.0, "OHIO", 1, None, 0, []),
    }


def test_ids_in_files_of_any_name(spark):
    jan, dec = "i94_jan16_sub.sas7bdat", "i94_dec16_sub.sas7bdat"
    rows = [(1.0, "b"), (1.0, "a"), (1.0, "a"), (2.0, "a"), (2.0, dec), (2.0, jan), (3.0, jan), (3.0, jan), (None, jan), (None, dec), (4.0, jan), (4.0, None)]
    got = sorted(map(tuple, audits.cross_file_repeated_ids(spark.createDataFrame(rows, "cicid double, src_file string")).collect()))
    assert got == [(1.0, 2, 3, "a", "b"), (2.0, 3, 3, jan, "a")]


def test_the_first_month_has_no_previous_one(spark):
    months = [0, 1, 1, 2, 4]
    fact = spark.createDataFrame([("NEVADA", m, "Pleasure") for m in months], "address string, month int, visa string")
    got = {r.month: (r.previous, r.change) for r in profiles.month_over_month_change_by_state(fact).collect()}
    assert got == {0: (None, None), 1: (None, None), 2: (2, -1), 4: (None, None)}

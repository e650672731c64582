"""Names left in texts; all people, addresses and texts are made up for the test."""

from courselake.plans.leaks import identity_leaks


def test_names_and_addresses_are_found_as_whole_words(spark):
    members = [
        (1, 5, "Ana María  Ruiz", "ana.ruiz@example.edu"), (2, 5, "Bo", None), (3, 5, " \t", ""), (4, 5, "***", "x@y.z"),
        (5, 6, "Bo", None), (6, 5, "O'Neil, J. (TA)", "bo@example.edu"), (7, None, "Bo", None),
    ]
    texts = [
        (1, 5, "thanks ANA\nMARÍA\t ruiz!"), (2, 5, "ana maria ruiz, Bob, bo2, kbo"), (3, 5, "ask bo@example.edu or (bo)"), (4, 5, None),
        (5, 5, "rated ***"), (6, 5, "o'neil, j. (ta) wrote to ana.ruiz@example.education"), (7, None, "bo"), (8, 6, "Bo"), (9, 5, "a*** b, o'neil, j. (ta)s"),
    ]
    found = identity_leaks(
        spark.createDataFrame(texts, "text_id long, course_id long, text string"),
        spark.createDataFrame(members, "user_id long, course_id long, name string, email string"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, True, False), (3, 2, True, False), (3, 6, False, True), (5, 4, True, False), (6, 6, True, False), (8, 5, True, False),
    ]

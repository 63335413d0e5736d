import numpy as np

from cartlens.operators.factors import best_new_products


def test_best_new_products_equal_scoring_every_pair(spark):
    random = np.random.default_rng(7)
    users, products = (random.integers(-99, 100, (n, 9)).astype(np.float32) for n in (40, 3000))
    products[1::2] = products[::2]  # equal products tie
    held = [random.choice(3000, n, replace=False).tolist() for n in [0, 2996, 3000, *[50] * 37]]
    scores = users @ products.T  # exact, as these are whole numbers
    expected = []
    for user, own in enumerate(held):
        new = np.setdiff1d(np.arange(3000), own)
        best = new[np.lexsort([-new, -scores[user, new]])][:5]  # a larger id has a smaller name here
        expected += [(100 + user, rank, 9000 - int(product), float(scores[user, product])) for rank, product in enumerate(best, 1)]
    asked = spark.createDataFrame([(i, 100 + i, v.tolist(), own) for i, (v, own) in enumerate(zip(users, held))],
                                  "id int, user_id long, features array<float>, held array<int>")
    offered = spark.createDataFrame([(i, 9000 - i, v.tolist()) for i, v in enumerate(products)], "id int, product_id long, features array<float>")
    for groups, blocks in ((1, 1), (50, 3)):  # more groups than users leave some empty
        assert sorted(map(tuple, best_new_products(asked, offered, 5, groups, blocks).collect())) == expected

"""Models trained on loaded trips.

Each trip model exposes `train(trips, path)`, which fits and saves it, and `score(trips, path)`,
which loads it and adds a prediction to every row, including rows with nulls.
"""

"""The domain jobs: ratings, trips, property sales, road accidents, stations, drives,
recommendations, and whole bronze -> silver -> gold runs."""

"""wayfarer: a Spark-native destination recommender and catalog analytics library.

Every job is a function from DataFrames to DataFrames. Raw tables of destinations,
travelers, visits, reviews, a feedback log and trip requests go in; a scored catalog,
traveler profiles, interaction scores, content-similarity and latent-factor models,
and per-request recommendation lists come out.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

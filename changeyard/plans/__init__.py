"""End-to-end batch jobs: the warehouse layers, the order examples and word counts."""

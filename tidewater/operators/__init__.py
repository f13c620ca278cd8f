"""Table operators: DataFrame in, DataFrame out, composable with ``DataFrame.transform``."""

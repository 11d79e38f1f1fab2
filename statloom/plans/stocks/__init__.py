"""Stock scenarios: price paths, yields and outcome probabilities across many series."""

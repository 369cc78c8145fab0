"""Models trained with MLlib. Each job takes an ``is_test`` condition that marks the rows held out from training."""

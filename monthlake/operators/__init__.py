"""DataFrame operators that stay parallel when keys are skewed."""

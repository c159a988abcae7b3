"""Column expressions for tokenization, n-gram windows, smoothing and UTC timestamps."""

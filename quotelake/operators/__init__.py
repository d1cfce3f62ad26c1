"""DataFrame-to-DataFrame operators: bars, features, Markov chains, runs, landing and checks."""

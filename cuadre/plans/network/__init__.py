"""Graph analysis: supplier entity resolution across tax ids, and buyer-supplier networks."""

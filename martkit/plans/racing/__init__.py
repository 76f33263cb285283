"""Motor racing: results, lap times, positions, standings and ratings for whole archives."""

"""DataFrame-to-DataFrame transformations, independent of where data is read or published."""

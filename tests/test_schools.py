"""Tests for joining candidates to schools."""

from boletim.operators import schools
from boletim.operators.privacy import anonymize
from boletim.operators.skew import salted_join
from boletim.sources.inputs import Inputs
from tests.support import assert_same_rows

# Dummy salt for tests.
SALT = "pepper"


def test_candidate_fact_shuffles_binary_pseudonyms_when_schools_cannot_be_broadcast(
    spark, awkward, monkeypatch
):
    def salted_join_spy(df, lookup_df, join_keys):
        if "co_escola" in join_keys:
            pseudonym_dtypes.append(dict(df.dtypes)["aluno_anon_id"])
        return salted_join(df, lookup_df, join_keys)

    inputs = Inputs(spark, awkward)
    pseudonym_dtypes = []
    tables = anonymize(inputs.candidates, SALT), inputs.schools, inputs.municipalities
    expected = schools.candidate_fact(*tables).toArrow()
    monkeypatch.setattr(schools, "lookup_join", salted_join_spy)
    assert_same_rows(schools.candidate_fact(*tables), expected)
    assert pseudonym_dtypes == ["binary"]

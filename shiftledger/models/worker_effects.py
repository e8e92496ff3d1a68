"""Estimate each worker's effect on output, controlling for the machines they operated.

The model is a ridge regression of log quantity on worker and machine. Worker effects have a closed
form given the machine effects, which reduces the problem to a linear system over machines. It is
solved by the conjugate gradient method with every vector stored in a DataFrame, so only a few
aggregates are collected to the driver per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.quantities import null_to_zero
from shiftledger.operators.joins import KEY_ROWS, salted_join, key_rows, with_salt
from shiftledger.sources.workspace import stage_as_parquet


def worker_machine_effects(
    master_df: DataFrame,
    l2_penalty: float = 10.0,
    tolerance: float = 0.005,
    max_iter: int = 1_000,
) -> DataFrame:
    """Estimate each worker's and machine's multiplicative effect (`factor`) on output per record.

    The log of every factor is guaranteed to be within `tolerance` of the exact solution.
    """
    pairs_df = _aggregate_worker_machine_pairs(master_df, l2_penalty)
    machines_df = _solve_conjugate_gradient(
        _init_solver_state(pairs_df, l2_penalty), pairs_df, tolerance, max_iter
    )

    residual = F.col("deviation") - F.col("registros") * F.col("effect")
    workers_df = (
        salted_join(
            pairs_df, machines_df.select("maquina", "effect", KEY_ROWS), "maquina"
        )
        .groupBy("operador")
        .agg(
            F.sum("registros").alias("registros"),
            F.sum(residual / F.col("worker_weight")).alias("effect"),
        )
    )

    def to_factors(effects_df: DataFrame, dimension: str) -> DataFrame:
        return effects_df.select(
            F.lit(dimension).alias("dimension"),
            F.col(dimension).alias("member"),
            "registros",
            F.exp("effect").alias("factor"),
        )

    return to_factors(workers_df, "operador").unionByName(
        to_factors(machines_df, "maquina")
    )


def _aggregate_worker_machine_pairs(
    master_df: DataFrame, l2_penalty: float
) -> DataFrame:
    """Compute the record count and sum of centred log quantities per worker-machine pair.

    The pairs are salted once here, and the joins in every iteration reuse those salts.
    """
    totals_df = stage_as_parquet(
        master_df.filter(F.col("cantidad") > 0)
        .dropna(subset=["operador", "maquina"])
        .groupBy("operador", "maquina")
        .agg(F.count("*").alias("registros"), F.sum(F.log("cantidad")).alias("log_sum"))
    )
    mean_log_quantity = totals_df.agg(
        F.try_divide(F.sum("log_sum"), F.sum("registros"))
    ).scalar()
    pairs_df = totals_df
    for key in ("operador", "maquina"):
        pairs_df = with_salt(pairs_df, totals_df.groupBy(key).agg(key_rows()), key)
    pairs_df = pairs_df.withColumn(
        "deviation", F.col("log_sum") - F.col("registros") * mean_log_quantity
    )
    workers_df = pairs_df.groupBy("operador").agg(
        (F.sum("registros") + l2_penalty).alias("worker_weight"),
        F.sum("deviation").alias("worker_deviation"),
        key_rows(),
    )
    return stage_as_parquet(
        salted_join(pairs_df.drop("log_sum"), workers_df, "operador")
    )


def _init_solver_state(pairs_df: DataFrame, l2_penalty: float) -> DataFrame:
    """Initialize the solver with zero effects, so the residual equals the right-hand side."""
    record_count = F.col("registros")
    worker_share = record_count / F.col("worker_weight")
    system_df = pairs_df.groupBy("maquina").agg(
        F.sum(record_count).alias("registros"),
        (F.sum(record_count) + l2_penalty).alias("weight"),
        (F.sum(record_count * (1 - worker_share)) + l2_penalty).alias("diagonal"),
        ((F.sum(worker_share) + 1) * l2_penalty).alias("row_sum"),
        F.sum(F.col("deviation") - worker_share * F.col("worker_deviation")).alias(
            "residual"
        ),
        key_rows(),
    )
    return system_df.withColumns(
        {"effect": F.lit(0.0), "direction": F.col("residual") / F.col("diagonal")}
    )


def _solve_conjugate_gradient(
    state_df: DataFrame, pairs_df: DataFrame, tolerance: float, max_iter: int
) -> DataFrame:
    """Solve for the machine effects by conjugate gradient with a Jacobi (diagonal) preconditioner.

    The matrix is diagonally dominant with non-positive off-diagonal entries, so the error in any
    effect is bounded by the largest ratio of absolute residual to row sum.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    diagonal = F.col("diagonal")
    for _ in range(max_iter):
        state_df = stage_as_parquet(_with_matrix_vector_product(state_df, pairs_df))
        error_bound, curvature, residual_sq_norm, cross_term, matvec_sq_norm = (
            state_df.agg(
                null_to_zero(F.max(F.abs(residual) / F.col("row_sum"))),
                F.sum(direction * matvec),
                F.sum(residual * residual / diagonal),
                F.sum(residual * matvec / diagonal),
                F.sum(matvec * matvec / diagonal),
            ).first()
        )
        if error_bound <= tolerance:
            return state_df
        alpha = residual_sq_norm / curvature
        beta = (
            residual_sq_norm - 2 * alpha * cross_term + alpha**2 * matvec_sq_norm
        ) / residual_sq_norm
        state_df = state_df.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        ).withColumn("direction", residual / diagonal + beta * direction)
    raise RuntimeError(f"the effects did not converge within {max_iter} steps")


def _with_matrix_vector_product(state_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Add `image`, the system matrix times `direction`, aggregating by worker then by machine."""
    record_count = F.col("registros")
    worker_response = F.sum(record_count * F.col("direction") / F.col("worker_weight"))
    workers_df = (
        salted_join(
            pairs_df, state_df.select("maquina", "direction", KEY_ROWS), "maquina"
        )
        .groupBy("operador")
        .agg(worker_response.alias("response"), key_rows())
    )
    absorbed_df = (
        salted_join(pairs_df, workers_df, "operador")
        .groupBy("maquina")
        .agg(F.sum(record_count * F.col("response")).alias("absorbed"))
    )
    matvec = F.col("weight") * F.col("direction") - F.col("absorbed")
    return (
        state_df.join(absorbed_df, "maquina")
        .withColumn("image", matvec)
        .drop("absorbed")
    )

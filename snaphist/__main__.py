import sys

from snaphist.cli import main

sys.exit(main())
